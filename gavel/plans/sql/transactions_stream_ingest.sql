-- Every delivered bid line once.
SELECT * FROM source_transactions
