-- uses: silver_sales, silver_transactions
SELECT sales_id, sales_days FROM (SELECT sales_id, max(sales_days) AS sales_days FROM silver_sales WHERE sales_id IS NOT NULL GROUP BY sales_id) s
WHERE NOT EXISTS (SELECT 1 FROM silver_transactions t WHERE t.sales_id = s.sales_id)
