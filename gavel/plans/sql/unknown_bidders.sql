-- uses: silver_transactions, silver_buyers
SELECT transactioner, count(*) AS bids,
       lower(transactioner) IN (SELECT lower(username) FROM silver_buyers WHERE username IS NOT NULL) AS case_match
FROM silver_transactions t
WHERE NOT EXISTS (SELECT 1 FROM silver_buyers b WHERE b.username = t.transactioner)
GROUP BY transactioner
