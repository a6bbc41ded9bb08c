-- uses: bronze_sales, bronze_transactions, bronze_buyers, quarantine_buyers, quarantine_transactions, silver_buyers, silver_sales, silver_transactions, silver_sales_sellers, silver_sellers, gold_items, gold_sales, gold_transactions, gold_buyers, gold_sellers
SELECT 'bronze_sales' AS table_name, count(*) AS row_count FROM bronze_sales
UNION ALL SELECT 'bronze_transactions' AS table_name, count(*) AS row_count FROM bronze_transactions
UNION ALL SELECT 'bronze_buyers' AS table_name, count(*) AS row_count FROM bronze_buyers
UNION ALL SELECT 'quarantine_buyers' AS table_name, count(*) AS row_count FROM quarantine_buyers
UNION ALL SELECT 'quarantine_transactions' AS table_name, count(*) AS row_count FROM quarantine_transactions
UNION ALL SELECT 'silver_buyers' AS table_name, count(*) AS row_count FROM silver_buyers
UNION ALL SELECT 'silver_sales' AS table_name, count(*) AS row_count FROM silver_sales
UNION ALL SELECT 'silver_transactions' AS table_name, count(*) AS row_count FROM silver_transactions
UNION ALL SELECT 'silver_sales_sellers' AS table_name, count(*) AS row_count FROM silver_sales_sellers
UNION ALL SELECT 'silver_sellers' AS table_name, count(*) AS row_count FROM silver_sellers
UNION ALL SELECT 'gold_items' AS table_name, count(*) AS row_count FROM gold_items
UNION ALL SELECT 'gold_sales' AS table_name, count(*) AS row_count FROM gold_sales
UNION ALL SELECT 'gold_transactions' AS table_name, count(*) AS row_count FROM gold_transactions
UNION ALL SELECT 'gold_buyers' AS table_name, count(*) AS row_count FROM gold_buyers
UNION ALL SELECT 'gold_sellers' AS table_name, count(*) AS row_count FROM gold_sellers
