SELECT datediff('day', CAST(CASE WHEN regexp_full_match("datetime", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,9}') THEN TRY_CAST(left("datetime", 26) AS TIMESTAMP) END AS DATE),
         TRY_CAST(NULLIF(regexp_extract(source_file, 'ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE))::INTEGER AS lag_days,
       count(*) AS bid_rows, count(DISTINCT source_file) AS files
FROM source_transactions GROUP BY lag_days
