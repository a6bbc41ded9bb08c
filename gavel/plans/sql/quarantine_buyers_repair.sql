-- uses: quarantine_buyers, buyers_current, buyers_current_by_username
SELECT coalesce(q.id, k.id, u.id) AS id, coalesce(q.name, k.name, u.name) AS name, coalesce(q.username, k.username, u.username) AS username,
       CASE WHEN contains(q.email, '@') THEN q.email ELSE coalesce(k.email, u.email) END AS email,
       q.country, q.phone, q.registered_at, q.updated_at
FROM (SELECT *, TRY_CAST(NULLIF(regexp_extract(id, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT) AS buyer_number FROM quarantine_buyers) q
LEFT JOIN buyers_current k ON k.buyer_id = q.buyer_number
LEFT JOIN buyers_current_by_username u ON q.buyer_number IS NULL AND u.username = q.username
WHERE k.buyer_id IS NOT NULL OR u.username IS NOT NULL
