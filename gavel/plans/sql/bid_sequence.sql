-- uses: silver_transactions
SELECT sales_id, "datetime", transactioner, "transaction", item_id,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       max("transaction") OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
       "transaction" - max("transaction") OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS raise
FROM (SELECT DISTINCT sales_id, "datetime", transactioner, "transaction", item_id FROM silver_transactions
      WHERE sales_id IS NOT NULL AND "datetime" IS NOT NULL) d
WINDOW w AS (PARTITION BY sales_id ORDER BY "datetime" ASC NULLS FIRST, "transaction" ASC NULLS FIRST,
             transactioner ASC NULLS FIRST, item_id ASC NULLS FIRST)
