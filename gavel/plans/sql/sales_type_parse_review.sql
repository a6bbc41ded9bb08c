-- uses: silver_sales
SELECT sales_type, max(sales_days) AS sales_days, count(DISTINCT sales_id) AS sales
FROM silver_sales GROUP BY sales_type
