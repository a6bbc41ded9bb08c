-- Distinct raw (salesid, sales_type) pairs, typed after deduplication.
SELECT TRY_CAST(NULLIF(regexp_extract(salesid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT) AS sales_id, sales_type, TRY_CAST(NULLIF(regexp_extract(sales_type, '([0-9]+)', 1), '') AS INTEGER) AS sales_days
FROM (SELECT DISTINCT salesid, sales_type FROM source_sales) pairs
