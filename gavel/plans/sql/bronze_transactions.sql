-- The raw bid feed, unchanged.
SELECT * FROM source_transactions
