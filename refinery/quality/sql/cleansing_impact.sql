-- uses: ranked_customers, cleaned_products, cleaned_sales, cleaned_demographics, cleaned_locations
WITH pairs(table_name, pair) AS (
    SELECT 'crm_cust_info', unnest([
        ['cst_firstname', cst_firstname, clean_firstname], ['cst_lastname', cst_lastname, clean_lastname],
        ['cst_marital_status', cst_marital_status, clean_marital_status], ['cst_gndr', cst_gndr, clean_gndr]])
    FROM ranked_customers WHERE feed = 'current' AND cst_id IS NOT NULL AND place = 1
    UNION ALL
    SELECT 'crm_prd_info', unnest([
        ['prd_cost', raw.prd_cost::TEXT, prd_cost::TEXT], ['prd_line', raw.prd_line, prd_line],
        ['prd_end_dt', raw.prd_end_dt::DATE::TEXT, prd_end_dt::TEXT]])
    FROM cleaned_products WHERE feed = 'current'
    UNION ALL
    SELECT 'crm_sales_details', unnest([
        ['sls_order_dt', raw.sls_order_dt::TEXT, strftime(sls_order_dt, '%Y%m%d')],
        ['sls_ship_dt', raw.sls_ship_dt::TEXT, strftime(sls_ship_dt, '%Y%m%d')],
        ['sls_due_dt', raw.sls_due_dt::TEXT, strftime(sls_due_dt, '%Y%m%d')],
        ['sls_sales', raw.sls_sales::TEXT, sls_sales::TEXT], ['sls_price', raw.sls_price::TEXT, sls_price::TEXT]])
    FROM cleaned_sales WHERE batch_date IS NULL
    UNION ALL
    SELECT 'erp_cust_az12',
           unnest([['cid', raw.cid, cid], ['bdate', raw.bdate::TEXT, bdate::TEXT], ['gen', raw.gen, gen]])
    FROM cleaned_demographics
    UNION ALL
    SELECT 'erp_loc_a101', unnest([['cid', raw.cid, cid], ['cntry', raw.cntry, cntry]]) FROM cleaned_locations
)
SELECT table_name, pair[1] AS column_name, count(*) AS n_rows,
       count(*) FILTER (pair[2] IS NULL AND pair[3] IS NOT NULL) AS n_filled,
       count(*) FILTER (pair[2] IS NOT NULL AND pair[3] IS NULL) AS n_nulled,
       count(*) FILTER (pair[2] != pair[3]) AS n_changed,
       count(*) FILTER (pair[3] = 'n/a') AS n_unknown
FROM pairs
GROUP BY ALL
