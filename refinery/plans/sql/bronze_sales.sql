-- uses: judged_lines
SELECT f[1] AS sls_ord_num, f[2] AS sls_prd_key, f[3]::BIGINT AS sls_cust_id,
       f[4]::INTEGER AS sls_order_dt, f[5]::INTEGER AS sls_ship_dt, f[6]::INTEGER AS sls_due_dt,
       f[7]::INTEGER AS sls_sales, f[8]::INTEGER AS sls_quantity, f[9]::INTEGER AS sls_price
FROM judged_lines
WHERE table_name = 'crm_sales_details' AND reason IS NULL
