-- uses: silver_transactions
SELECT CAST(year(date_transaction) AS INTEGER) AS calendar_year, CAST(month(date_transaction) AS INTEGER) AS month_of_year,
       CASE WHEN isodow(date_transaction) <= 5 THEN 'Y' ELSE 'N' END AS is_week_day, count(*) AS bids, sum("transaction") AS amount,
       sum("transaction") / count(*) AS avg_amount
FROM silver_transactions WHERE date_transaction IS NOT NULL GROUP BY 1, 2, 3
