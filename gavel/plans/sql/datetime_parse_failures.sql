SELECT regexp_replace("datetime", '[0-9]', '9', 'g') AS shape, count(*) AS failures, min("datetime") AS example
FROM source_transactions WHERE "datetime" IS NOT NULL AND NOT regexp_full_match("datetime", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,9}')
GROUP BY shape
