-- Typed bids with amount and bidder present.
SELECT * FROM (
  SELECT TRY_CAST(NULLIF(regexp_extract(salesid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT) AS sales_id,
         TRY_CAST(NULLIF(regexp_extract("transaction", '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS "transaction",
         transactioner,
         TRY_CAST(NULLIF(regexp_extract(opentransaction, '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS open_transaction,
         TRY_CAST(NULLIF(regexp_extract(itemid, '^ *([+-]?[0-9]+)(?:[.][0-9]*)? *$', 1), '') AS BIGINT) AS item_id,
         item,
         trim(item_description, ' ') AS item_description,
         TRY_CAST(NULLIF(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS price,
         CASE WHEN regexp_full_match("datetime", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,9}') THEN TRY_CAST(left("datetime", 26) AS TIMESTAMP) END AS "datetime",
         CAST(CASE WHEN regexp_full_match("datetime", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,9}') THEN TRY_CAST(left("datetime", 26) AS TIMESTAMP) END AS DATE) AS date_transaction
  FROM source_transactions
) typed
WHERE "transaction" IS NOT NULL AND transactioner IS NOT NULL
