SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(seller_id, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS INTEGER) AS seller_id, TRY_CAST(NULLIF(regexp_extract(salesid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT) AS sales_id FROM source_sales
