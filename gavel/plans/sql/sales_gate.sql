SELECT 'valid_salesid' AS rule, count(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(salesid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT) IS NOT NULL) AS passed,
       count(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(salesid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT) IS NULL) AS failed FROM source_sales
UNION ALL
SELECT 'valid_sales_type', count(*) FILTER (WHERE sales_type IS NOT NULL), count(*) FILTER (WHERE sales_type IS NULL) FROM source_sales
