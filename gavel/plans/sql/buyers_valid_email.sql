SELECT * FROM source_buyers WHERE email IS NOT NULL AND contains(email, '@')
