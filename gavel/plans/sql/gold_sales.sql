-- uses: silver_sales
SELECT sales_id, sales_type, sales_days FROM silver_sales
