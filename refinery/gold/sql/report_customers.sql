-- uses: silver_customers, silver_sales
SELECT cst_id, count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS n_orders,
       count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS n_products, sum(coalesce(sls_sales, 0))::BIGINT AS amount,
       min(sls_order_dt) AS first_order, max(sls_order_dt) AS last_order,
       (DATE '2025-01-01' - last_order)::INTEGER AS idle_days, rank() OVER (ORDER BY amount DESC) AS amount_rank
FROM silver_customers LEFT JOIN silver_sales ON cst_id = sls_cust_id
GROUP BY cst_id
