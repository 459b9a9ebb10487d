-- uses: flagged_sales
SELECT nullif(raw.sls_due_dt, 0) AS sls_due_dt FROM flagged_sales WHERE bad_due_date
