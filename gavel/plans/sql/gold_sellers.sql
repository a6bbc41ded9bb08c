-- uses: silver_sellers
SELECT * FROM silver_sellers
