-- uses: silver_sales, gold_dim_customers, gold_dim_products
WITH ruling AS (
    SELECT sls_prd_key, sls_order_dt, max(product_sk) AS product_sk, arg_max(prd_cost, product_sk) AS prd_cost
    FROM (SELECT DISTINCT sls_prd_key, sls_order_dt FROM silver_sales)
    JOIN gold_dim_products ON nullif(upper(rtrim(sls_prd_key, ' ')), '') = upper(rtrim(prd_key, ' '))
    WHERE sls_order_dt BETWEEN coalesce(prd_start_dt, sls_order_dt) AND coalesce(prd_end_dt, sls_order_dt)
    GROUP BY sls_prd_key, sls_order_dt
)
SELECT s.* EXCLUDE (dwh_create_date), customer_sk, product_sk, sls_quantity::BIGINT * prd_cost AS cost
FROM silver_sales s
LEFT JOIN ruling USING (sls_prd_key, sls_order_dt)
LEFT JOIN gold_dim_customers ON sls_cust_id = cst_id
