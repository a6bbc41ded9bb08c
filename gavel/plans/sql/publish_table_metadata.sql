SELECT 'bronze_sales' AS table_name, 'bronze' AS layer, true AS has_comment, count(*) AS row_count FROM source_sales
UNION ALL SELECT 'bronze_transactions', 'bronze', true, count(*) FROM source_transactions
UNION ALL SELECT 'bronze_buyers', 'bronze', true, count(*) FROM source_buyers
