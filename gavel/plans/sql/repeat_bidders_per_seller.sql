-- uses: gold_transactions
SELECT seller_id, count(*) AS bidders, count(*) FILTER (WHERE n >= 2) AS repeat_bidders
FROM (SELECT seller_id, transactioner, count(DISTINCT sales_id) AS n FROM gold_transactions
      WHERE seller_id IS NOT NULL AND sales_id IS NOT NULL GROUP BY seller_id, transactioner) p
GROUP BY seller_id
