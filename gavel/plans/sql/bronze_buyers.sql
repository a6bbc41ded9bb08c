-- The raw buyer feed, unchanged.
SELECT * FROM source_buyers
