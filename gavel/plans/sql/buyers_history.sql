-- uses: silver_buyers
SELECT buyer_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, id, username, email, country
FROM (SELECT DISTINCT * FROM silver_buyers) b, LATERAL (SELECT TRY_CAST(NULLIF(regexp_extract(id, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT) AS buyer_id, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN TRY_CAST(replace(left(updated_at, 19), 'T', ' ') AS TIMESTAMP) END AS valid_from) k
WHERE buyer_id IS NOT NULL AND valid_from IS NOT NULL
WINDOW w AS (PARTITION BY buyer_id ORDER BY valid_from ASC, email ASC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST, username ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, registered_at ASC NULLS LAST, updated_at ASC NULLS LAST)
