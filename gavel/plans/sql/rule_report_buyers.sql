SELECT 'valid_id' AS rule, count(*) FILTER (WHERE coalesce(id IS NOT NULL, false)) AS passed, count(*) FILTER (WHERE NOT coalesce(id IS NOT NULL, false)) AS failed FROM source_buyers
UNION ALL
SELECT 'valid_name' AS rule, count(*) FILTER (WHERE coalesce(name IS NOT NULL, false)) AS passed, count(*) FILTER (WHERE NOT coalesce(name IS NOT NULL, false)) AS failed FROM source_buyers
UNION ALL
SELECT 'valid_username' AS rule, count(*) FILTER (WHERE coalesce(username IS NOT NULL, false)) AS passed, count(*) FILTER (WHERE NOT coalesce(username IS NOT NULL, false)) AS failed FROM source_buyers
UNION ALL
SELECT 'valid_email' AS rule, count(*) FILTER (WHERE coalesce(email IS NOT NULL AND contains(email, '@'), false)) AS passed, count(*) FILTER (WHERE NOT coalesce(email IS NOT NULL AND contains(email, '@'), false)) AS failed FROM source_buyers
