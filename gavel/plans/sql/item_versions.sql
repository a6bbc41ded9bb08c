-- uses: silver_transactions
SELECT item_id, item, item_description, count(*) AS bids FROM silver_transactions
WHERE item_id IN (SELECT item_id FROM (SELECT DISTINCT item_id, item, item_description FROM silver_transactions WHERE item_id IS NOT NULL) v
                  GROUP BY item_id HAVING count(*) >= 2)
GROUP BY item_id, item, item_description
