SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(seller_id, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS INTEGER) AS seller_id, name, email, username FROM source_sales
