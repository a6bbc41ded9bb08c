-- The raw sales feed, unchanged.
SELECT * FROM source_sales
