-- uses: silver_sales
WITH lines AS (
    SELECT *, date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY ALL),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INTEGER AS month_no,
           count(DISTINCT sls_cust_id) AS n_active, sum(coalesce(sls_sales, 0))::BIGINT AS amount
    FROM lines
    GROUP BY ALL
)
SELECT cohort_month, month_no, cohort_size, n_active, n_active / cohort_size AS retention, amount,
       sum(amount) OVER (PARTITION BY cohort_month ORDER BY month_no) / cohort_size AS value_to_date
FROM months JOIN sizes USING (cohort_month)
