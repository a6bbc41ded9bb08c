-- uses: silver_transactions, silver_sales_sellers
SELECT * FROM silver_transactions t
WHERE t.sales_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_sales_sellers b WHERE b.sales_id = t.sales_id)
