-- uses: quarantine_transactions
SELECT source_file, count(*) AS quarantined, count(*) FILTER (WHERE "transaction" IS NULL) AS missing_amount,
       count(*) FILTER (WHERE transactioner IS NULL) AS missing_bidder
FROM quarantine_transactions GROUP BY source_file
