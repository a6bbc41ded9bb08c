-- uses: silver_transactions
SELECT item_id, count(*) AS bids, min(open_transaction) AS open_price, max(price) AS buy_now,
       max("transaction") AS max_bid,
       CASE WHEN min(open_transaction) <> 0 THEN max("transaction") / min(open_transaction) END AS over_open,
       count(*) FILTER (WHERE price IS NOT NULL AND "transaction" > price) AS above_buy_now
FROM silver_transactions WHERE item_id IS NOT NULL GROUP BY item_id
