-- uses: silver_buyers
SELECT * FROM silver_buyers
