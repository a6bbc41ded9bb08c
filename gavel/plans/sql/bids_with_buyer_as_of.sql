-- uses: silver_transactions, silver_buyers
SELECT t.sales_id, t.item_id, t.transactioner, t."transaction", t."datetime",
       b.best.id AS buyer_id, b.best.email AS buyer_email, b.best.country AS buyer_country, b.best.valid_from AS valid_from
FROM silver_transactions t LEFT JOIN (
  SELECT bid.transactioner, bid."datetime",
         first(v ORDER BY v.valid_from DESC, v.email NULLS LAST, v.id NULLS LAST, v.name NULLS LAST, v.country NULLS LAST, v.phone NULLS LAST, v.registered_at NULLS LAST) AS best
  FROM (SELECT DISTINCT transactioner, "datetime" FROM silver_transactions) bid
  JOIN (SELECT *, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN TRY_CAST(replace(left(updated_at, 19), 'T', ' ') AS TIMESTAMP) END AS valid_from FROM silver_buyers) v
    ON v.username = bid.transactioner AND v.valid_from <= bid."datetime"
  GROUP BY ALL
) b ON b.transactioner = t.transactioner AND b."datetime" = t."datetime"
