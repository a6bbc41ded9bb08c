-- Compaction keeps the bronze rows.
SELECT * FROM source_transactions
