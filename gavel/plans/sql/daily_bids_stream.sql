-- uses: silver_transactions
SELECT date_transaction AS day, count(*) AS bids, sum("transaction") AS amount, count(DISTINCT transactioner) AS bidders
FROM silver_transactions WHERE "datetime" IS NOT NULL GROUP BY 1
