SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY bid_rows DESC) AS INTEGER) AS rank, sales_id, bid_rows,
         bid_rows / (SELECT count(*) FROM source_transactions)::DOUBLE AS share
  FROM (SELECT TRY_CAST(NULLIF(regexp_extract(salesid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT) AS sales_id, count(*) AS bid_rows FROM source_transactions GROUP BY 1) k
) r WHERE rank <= 5
