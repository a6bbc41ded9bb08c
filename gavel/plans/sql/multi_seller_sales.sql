-- uses: silver_transactions, silver_sales_sellers
SELECT s.sales_id, s.sellers, coalesce(b.bids, 0) AS bids, s.sellers * coalesce(b.bids, 0) AS fact_rows
FROM (SELECT sales_id, count(*) AS sellers FROM silver_sales_sellers WHERE sales_id IS NOT NULL GROUP BY sales_id HAVING count(*) >= 2) s
LEFT JOIN (SELECT sales_id, count(*) AS bids FROM silver_transactions GROUP BY sales_id) b ON b.sales_id = s.sales_id
