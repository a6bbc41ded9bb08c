-- uses: gold_transactions
SELECT seller_id, CAST(date_trunc('month', date_transaction) AS DATE) AS month, count(*) AS bids,
       sum("transaction") AS amount, max("transaction") AS top_bid, count(DISTINCT transactioner) AS bidders
FROM gold_transactions WHERE date_transaction IS NOT NULL GROUP BY 1, 2
