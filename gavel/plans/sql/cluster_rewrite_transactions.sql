-- uses: gold_transactions
SELECT * FROM gold_transactions
