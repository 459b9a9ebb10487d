-- uses: silver_products
SELECT prd_id, count(*) AS n FROM silver_products GROUP BY ALL HAVING count(prd_id) != 1
