-- uses: silver_buyers, quarantine_buyers, silver_transactions, quarantine_transactions, silver_sales_sellers, gold_transactions, silver_sales
SELECT 'buyers_bronze' AS "check", (SELECT count(*) FROM source_buyers) AS value
UNION ALL SELECT 'buyers_silver', (SELECT count(*) FROM silver_buyers)
UNION ALL SELECT 'buyers_quarantine', (SELECT count(*) FROM quarantine_buyers)
UNION ALL SELECT 'buyers_unaccounted', (SELECT count(*) FROM source_buyers) - (SELECT count(*) FROM silver_buyers) - (SELECT count(*) FROM quarantine_buyers)
UNION ALL SELECT 'bids_bronze', (SELECT count(*) FROM source_transactions)
UNION ALL SELECT 'bids_silver', (SELECT count(*) FROM silver_transactions)
UNION ALL SELECT 'bids_quarantine', (SELECT count(*) FROM quarantine_transactions)
UNION ALL SELECT 'bids_lost', (SELECT count(*) FROM source_transactions) - (SELECT count(*) FROM silver_transactions) - (SELECT count(*) FROM quarantine_transactions)
UNION ALL SELECT 'bids_unmatched', (SELECT count(*) FROM silver_transactions t WHERE NOT EXISTS (SELECT 1 FROM silver_sales_sellers b WHERE b.sales_id = t.sales_id))
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM gold_transactions)
UNION ALL SELECT 'fact_extra', (SELECT count(*) FROM gold_transactions) - (SELECT count(*) FROM silver_transactions t WHERE EXISTS (SELECT 1 FROM silver_sales_sellers b WHERE b.sales_id = t.sales_id))
UNION ALL SELECT 'sales_dup_ids', (SELECT count(*) - count(DISTINCT sales_id) FROM silver_sales)
