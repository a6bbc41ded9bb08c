-- uses: warehouse_refresh
SELECT * FROM warehouse_refresh
