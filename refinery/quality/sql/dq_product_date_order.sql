-- uses: silver_products
SELECT * FROM silver_products WHERE prd_start_dt > prd_end_dt
