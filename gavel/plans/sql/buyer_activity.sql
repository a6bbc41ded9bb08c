-- uses: silver_transactions
SELECT transactioner, count(*) AS bids, count(DISTINCT sales_id) AS sales, sum("transaction") AS amount,
       max("transaction") AS max_bid, min("datetime") AS first_bid, max("datetime") AS last_bid
FROM silver_transactions GROUP BY transactioner
