-- uses: silver_sales
SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number, upper(rtrim(sls_prd_key, ' ')) AS product_key,
       count(*) AS n_lines,
       count(DISTINCT (sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price))
           AS n_variants,
       sum(coalesce(sls_sales, 0))::BIGINT AS amount
FROM silver_sales
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
GROUP BY ALL
HAVING n_lines > 1
