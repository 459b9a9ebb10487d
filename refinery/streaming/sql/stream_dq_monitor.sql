-- uses: flagged_sales
SELECT date_trunc('week', sls_order_dt)::DATE AS week_start, count(*) AS n_lines,
       count(*) FILTER (bad_due_date) AS n_bad_due_date, count(*) FILTER (bad_date_order) AS n_bad_date_order,
       count(*) FILTER (bad_amounts) AS n_bad_amounts,
       count(*) FILTER (bad_due_date OR bad_date_order OR bad_amounts) AS n_bad, n_bad / n_lines AS bad_share
FROM flagged_sales
GROUP BY week_start
