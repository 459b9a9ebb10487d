-- uses: silver_sales
WITH lines AS (
    SELECT *, date_trunc('month', sls_order_dt)::DATE AS order_month,
           sls_order_dt = min(sls_order_dt) OVER (PARTITION BY sls_cust_id) AS is_first
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM lines
),
months AS (
    SELECT order_month, sum(coalesce(sls_sales, 0))::BIGINT AS amount,
           count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS n_orders, count(DISTINCT sls_cust_id) AS n_customers,
           count(DISTINCT sls_cust_id) FILTER (is_first) AS new_customers
    FROM calendar LEFT JOIN lines USING (order_month)
    GROUP BY ALL
)
SELECT *, sum(amount) OVER (ORDER BY order_month)::BIGINT AS running_amount,
       lag(amount, 12) OVER (ORDER BY order_month) AS prior_year_amount
FROM months
