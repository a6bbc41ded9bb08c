-- uses: silver_sales
SELECT v.sales_id, v.versions, sp.spellings
FROM (SELECT sales_id, count(*) AS versions FROM silver_sales WHERE sales_id IS NOT NULL GROUP BY sales_id HAVING count(*) >= 2) v
LEFT JOIN (SELECT TRY_CAST(NULLIF(regexp_extract(salesid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT) AS sales_id, count(DISTINCT salesid) AS spellings FROM source_sales GROUP BY 1) sp
ON sp.sales_id = v.sales_id
