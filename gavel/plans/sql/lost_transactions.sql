SELECT "transaction" AS raw_amount, count(*) AS lost_rows FROM source_transactions
WHERE "transaction" IS NOT NULL AND transactioner IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract("transaction", '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) IS NULL
GROUP BY "transaction"
