-- uses: silver_buyers
SELECT lower(regexp_replace(regexp_extract(email, '@([^@]*)$', 1), '^\s+|\s+$', '', 'g')) AS domain, count(*) AS "rows", count(DISTINCT id) AS buyers
FROM silver_buyers GROUP BY 1
