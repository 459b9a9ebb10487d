-- uses: silver_customers
SELECT * EXCLUDE (dwh_create_date)
FROM silver_customers JOIN (SELECT cst_id, count(*) AS n_records FROM crm_cust_info GROUP BY ALL) USING (cst_id)
