SELECT 'valid_salesid' AS rule, count(*) FILTER (WHERE coalesce(salesid IS NOT NULL, false)) AS passed, count(*) FILTER (WHERE NOT coalesce(salesid IS NOT NULL, false)) AS failed FROM source_sales
UNION ALL
SELECT 'valid_sales_type' AS rule, count(*) FILTER (WHERE coalesce(sales_type IS NOT NULL, false)) AS passed, count(*) FILTER (WHERE NOT coalesce(sales_type IS NOT NULL, false)) AS failed FROM source_sales
