-- uses: silver_transactions, silver_sales
SELECT CAST(year(t.date_transaction) AS INTEGER) AS calendar_year, CAST(quarter(t.date_transaction) AS INTEGER) AS quarter_of_year,
       d.sales_days, count(*) AS bids, sum(t."transaction") AS amount
FROM silver_transactions t LEFT JOIN (SELECT sales_id, max(sales_days) AS sales_days FROM silver_sales WHERE sales_id IS NOT NULL GROUP BY sales_id) d ON d.sales_id = t.sales_id
WHERE t.date_transaction IS NOT NULL GROUP BY 1, 2, 3
