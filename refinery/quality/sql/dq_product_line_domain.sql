-- uses: silver_products
SELECT prd_line FROM silver_products GROUP BY ALL
