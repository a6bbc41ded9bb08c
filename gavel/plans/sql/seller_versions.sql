-- uses: silver_sellers
SELECT seller_id, count(*) AS versions, count(DISTINCT email) AS emails, count(DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS emails_folded
FROM silver_sellers GROUP BY seller_id HAVING count(*) >= 2
