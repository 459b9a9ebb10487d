-- uses: merge_sales_orders, gold_dim_customers
SELECT sls_order_dt AS order_date, coalesce(upper(country), 'N/A') AS country, count(*) AS n_lines,
       sum(coalesce(sls_sales, 0))::BIGINT AS amount
FROM merge_sales_orders LEFT JOIN gold_dim_customers ON sls_cust_id = cst_id
WHERE batch_date IS NOT NULL
GROUP BY ALL
