-- uses: quarantine_buyers
SELECT broken, count(*) AS "rows", count(DISTINCT id) AS distinct_ids
FROM (SELECT id, concat_ws(',', CASE WHEN id IS NULL THEN 'valid_id' END, CASE WHEN name IS NULL THEN 'valid_name' END,
        CASE WHEN username IS NULL THEN 'valid_username' END,
        CASE WHEN NOT coalesce(email IS NOT NULL AND contains(email, '@'), false) THEN 'valid_email' END) AS broken
      FROM quarantine_buyers) q
GROUP BY broken
