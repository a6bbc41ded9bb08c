SELECT 'raw' AS stage, 'valid_transaction' AS rule, count(*) FILTER (WHERE "transaction" IS NOT NULL) AS passed, count(*) FILTER (WHERE NOT coalesce("transaction" IS NOT NULL, false)) AS failed FROM source_transactions
UNION ALL
SELECT 'raw' AS stage, 'valid_transactioner' AS rule, count(*) FILTER (WHERE transactioner IS NOT NULL) AS passed, count(*) FILTER (WHERE NOT coalesce(transactioner IS NOT NULL, false)) AS failed FROM source_transactions
UNION ALL
SELECT 'typed' AS stage, 'valid_transaction' AS rule, count(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract("transaction", '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) IS NOT NULL) AS passed, count(*) FILTER (WHERE NOT coalesce(TRY_CAST(NULLIF(regexp_extract("transaction", '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) IS NOT NULL, false)) AS failed FROM source_transactions
UNION ALL
SELECT 'typed' AS stage, 'valid_transactioner' AS rule, count(*) FILTER (WHERE transactioner IS NOT NULL) AS passed, count(*) FILTER (WHERE NOT coalesce(transactioner IS NOT NULL, false)) AS failed FROM source_transactions
