SELECT file_path, feed, header,
       list_filter(names, lambda x: list_contains(expected, x)) <> list_filter(expected, lambda x: list_contains(names, x)) AS reordered,
       array_to_string(list_filter(names, lambda x: NOT list_contains(expected, x)), ',') AS extra_columns,
       array_to_string(list_filter(expected, lambda x: NOT list_contains(names, x)), ',') AS missing_columns
FROM (SELECT file_path, feed, header, string_split(header, ',') AS names, CASE feed WHEN 'transactions' THEN ['salesid','transaction','transactioner','opentransaction','itemid','item','item_description','price','datetime']
                      WHEN 'sales' THEN ['salesid','sales_type','seller_id','name','email','username']
                      WHEN 'buyers' THEN ['id','name','username','email','country'] END AS expected
      FROM (SELECT file_path, regexp_extract(file_path, '^landing/([^/]+)/', 1) AS feed, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS header
            FROM landing_lines WHERE line_no = 1) h) x
WHERE expected IS NOT NULL AND names <> expected
