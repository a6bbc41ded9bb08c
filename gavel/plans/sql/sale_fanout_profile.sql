-- uses: silver_transactions, silver_sales_sellers
SELECT sellers, count(*) AS sales, sum(bids) AS bids, sum(sellers * bids) AS fact_rows FROM (
  SELECT coalesce(s.sellers, 0) AS sellers, coalesce(b.bids, 0) AS bids
  FROM (SELECT sales_id, count(*) AS bids FROM silver_transactions WHERE sales_id IS NOT NULL GROUP BY sales_id) b
  FULL OUTER JOIN (SELECT sales_id, count(*) AS sellers FROM silver_sales_sellers WHERE sales_id IS NOT NULL GROUP BY sales_id) s
  ON b.sales_id = s.sales_id
) x GROUP BY sellers
