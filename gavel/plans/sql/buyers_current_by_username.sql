-- uses: silver_buyers
SELECT id, name, username, email, country, phone, registered_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN TRY_CAST(replace(left(updated_at, 19), 'T', ' ') AS TIMESTAMP) END DESC NULLS LAST, email ASC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, registered_at ASC NULLS LAST, updated_at ASC NULLS LAST) AS rn
  FROM silver_buyers
) x WHERE rn = 1
