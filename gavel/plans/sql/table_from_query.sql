-- uses: silver_transactions
SELECT 'dim_calendar' AS table_name, 'Calendar dimension for the gold layer' AS comment, 'gold' AS layer,
       coalesce(last_day - first_day + 1, 0) AS row_count, first_day, last_day
FROM (SELECT make_date(min(year(date_transaction)), 1, 1) AS first_day, make_date(max(year(date_transaction)), 12, 31) AS last_day
      FROM silver_transactions) span
