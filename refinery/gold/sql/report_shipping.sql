-- uses: silver_sales, gold_dim_customers
WITH lines AS (
    SELECT coalesce(upper(country), 'N/A') AS country, year(sls_order_dt)::INTEGER AS order_year,
           (sls_ship_dt - sls_order_dt)::INTEGER AS wait, sls_ship_dt > sls_due_dt AS is_late
    FROM silver_sales LEFT JOIN gold_dim_customers ON sls_cust_id = cst_id
    WHERE sls_order_dt <= sls_ship_dt AND sls_order_dt <= sls_due_dt
)
SELECT country, order_year, count(*) AS n_lines, count(*) FILTER (is_late) AS n_late, avg(wait) AS mean_days,
       quantile_disc(wait, 0.5) AS median_days, quantile_disc(wait, 0.95) AS p95_days
FROM lines
GROUP BY ALL
