-- uses: silver_transactions
-- The calendar built today covers 1 January two years back to 31 December next year.
SELECT calendar_year, count(*) AS bids,
       coalesce(calendar_year BETWEEN year(current_date) - 2 AND year(current_date) + 1, false) AS covered
FROM (SELECT CAST(year(date_transaction) AS INTEGER) AS calendar_year FROM silver_transactions) t
GROUP BY calendar_year
