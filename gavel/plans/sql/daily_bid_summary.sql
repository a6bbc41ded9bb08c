-- uses: silver_transactions
SELECT date_transaction AS calendar_date, CASE WHEN isodow(date_transaction) <= 5 THEN 'Y' ELSE 'N' END AS is_week_day, count(*) AS bids,
       sum("transaction") AS amount, count(DISTINCT transactioner) AS bidders, count(DISTINCT sales_id) AS sales
FROM silver_transactions WHERE date_transaction IS NOT NULL GROUP BY date_transaction
