-- uses: silver_transactions, silver_sales_sellers
SELECT t."transaction", t.sales_id, t.item_id, b.seller_id, t.transactioner, t.open_transaction, t.price, t."datetime", t.date_transaction
FROM silver_transactions t JOIN silver_sales_sellers b ON t.sales_id = b.sales_id
