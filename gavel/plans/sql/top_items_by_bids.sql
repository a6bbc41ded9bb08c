-- uses: silver_transactions
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY bids DESC) AS INTEGER) AS rank, item_id, bids, amount
  FROM (SELECT item_id, count(*) AS bids, sum("transaction") AS amount FROM silver_transactions
        WHERE item_id IS NOT NULL GROUP BY item_id) i
) r WHERE rank <= 10
