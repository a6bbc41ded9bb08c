SELECT 'sales_id' AS column_name, 'salesid' AS raw_column, count("salesid") AS present, count(TRY_CAST(NULLIF(regexp_extract(salesid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT)) AS parsed, count("salesid") - count(TRY_CAST(NULLIF(regexp_extract(salesid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT)) AS failed FROM source_transactions
UNION ALL
SELECT 'item_id' AS column_name, 'itemid' AS raw_column, count("itemid") AS present, count(TRY_CAST(NULLIF(regexp_extract(itemid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT)) AS parsed, count("itemid") - count(TRY_CAST(NULLIF(regexp_extract(itemid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT)) AS failed FROM source_transactions
UNION ALL
SELECT 'transaction' AS column_name, 'transaction' AS raw_column, count("transaction") AS present, count(TRY_CAST(NULLIF(regexp_extract("transaction", '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS parsed, count("transaction") - count(TRY_CAST(NULLIF(regexp_extract("transaction", '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS failed FROM source_transactions
UNION ALL
SELECT 'open_transaction' AS column_name, 'opentransaction' AS raw_column, count("opentransaction") AS present, count(TRY_CAST(NULLIF(regexp_extract(opentransaction, '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS parsed, count("opentransaction") - count(TRY_CAST(NULLIF(regexp_extract(opentransaction, '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS failed FROM source_transactions
UNION ALL
SELECT 'price' AS column_name, 'price' AS raw_column, count("price") AS present, count(TRY_CAST(NULLIF(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS parsed, count("price") - count(TRY_CAST(NULLIF(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS failed FROM source_transactions
UNION ALL
SELECT 'datetime' AS column_name, 'datetime' AS raw_column, count("datetime") AS present, count(CASE WHEN regexp_full_match("datetime", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,9}') THEN TRY_CAST(left("datetime", 26) AS TIMESTAMP) END) AS parsed, count("datetime") - count(CASE WHEN regexp_full_match("datetime", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,9}') THEN TRY_CAST(left("datetime", 26) AS TIMESTAMP) END) AS failed FROM source_transactions
