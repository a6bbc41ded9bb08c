-- uses: silver_transactions
SELECT sales_id, top_bid, winner, won_at, bids FROM (
  SELECT sales_id, max("transaction") OVER w AS top_bid, transactioner AS winner, "datetime" AS won_at,
         count(*) OVER w AS bids,
         row_number() OVER (PARTITION BY sales_id ORDER BY "transaction" DESC, "datetime" ASC NULLS LAST, transactioner ASC) AS rn
  FROM silver_transactions WHERE sales_id IS NOT NULL
  WINDOW w AS (PARTITION BY sales_id)
) x WHERE rn = 1
