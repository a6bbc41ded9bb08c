-- uses: silver_transactions, silver_sales_sellers, silver_sellers
SELECT t.sales_id, p.seller_id, t.transactioner, count(*) AS bids, max(t."transaction") AS own_top,
       (SELECT max(o."transaction") FROM silver_transactions o WHERE o.sales_id = t.sales_id) AS sale_top
FROM silver_transactions t JOIN silver_sales_sellers p ON p.sales_id = t.sales_id
WHERE EXISTS (SELECT 1 FROM silver_sellers s WHERE s.seller_id = p.seller_id AND s.username = t.transactioner)
GROUP BY t.sales_id, p.seller_id, t.transactioner
