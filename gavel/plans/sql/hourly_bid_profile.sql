-- uses: silver_transactions
SELECT CAST(isodow(date_transaction) AS INTEGER) AS day_of_week_start_monday, CAST(hour("datetime") AS INTEGER) AS hour_utc,
       count(*) AS bids, avg("transaction") AS avg_amount
FROM silver_transactions WHERE "datetime" IS NOT NULL GROUP BY 1, 2
