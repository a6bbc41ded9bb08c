-- Raw buyer rows breaking a buyer rule.
SELECT * FROM source_buyers WHERE NOT coalesce(id IS NOT NULL AND name IS NOT NULL AND username IS NOT NULL AND email IS NOT NULL AND contains(email, '@'), false)
