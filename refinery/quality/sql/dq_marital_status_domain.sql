-- uses: silver_customers
SELECT cst_marital_status FROM silver_customers GROUP BY ALL
