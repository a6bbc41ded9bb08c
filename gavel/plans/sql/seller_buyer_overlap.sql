-- uses: silver_sellers, silver_transactions
SELECT s.username, s.seller_ids, b.bids
FROM (SELECT username, count(DISTINCT seller_id) AS seller_ids FROM silver_sellers WHERE username IS NOT NULL GROUP BY username) s
JOIN (SELECT transactioner, count(*) AS bids FROM silver_transactions GROUP BY transactioner) b ON b.transactioner = s.username
