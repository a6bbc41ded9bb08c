-- uses: gold_transactions
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY amount DESC) AS INTEGER) AS rank, seller_id, amount, bids
  FROM (SELECT seller_id, sum("transaction") AS amount, count(*) AS bids
        FROM gold_transactions WHERE seller_id IS NOT NULL GROUP BY seller_id) s
) r WHERE rank <= 10
