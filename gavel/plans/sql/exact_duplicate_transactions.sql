SELECT salesid, "transaction", transactioner, opentransaction, itemid, item, item_description, price, "datetime", count(*) AS copies, count(DISTINCT source_file) AS files
FROM source_transactions GROUP BY ALL HAVING count(*) >= 2
