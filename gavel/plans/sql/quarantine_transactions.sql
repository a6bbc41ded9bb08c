-- Raw bid rows whose amount or bidder text is missing.
SELECT * FROM source_transactions WHERE "transaction" IS NULL OR transactioner IS NULL
