-- uses: silver_customers, silver_demographics, silver_locations
WITH purged_ids AS (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL EXCEPT SELECT cst_id FROM crm_cust_next),
purged_keys AS (
    SELECT upper(trim(cst_key, ' ')) AS key
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL AND key != ''
    GROUP BY key
    HAVING bool_and(cst_id IN (FROM purged_ids))
),
places(layer, table_name, contents) AS (
    VALUES ('bronze', 'crm_cust_info', 'records'), ('silver', 'crm_cust_info', 'customers'),
           ('bronze', 'crm_prd_info', 'products'), ('silver', 'crm_prd_info', 'products'),
           ('bronze', 'crm_sales_details', 'sales'), ('silver', 'crm_sales_details', 'sales'),
           ('bronze', 'erp_cust_az12', 'demographics'), ('silver', 'erp_cust_az12', 'demographics'),
           ('bronze', 'erp_loc_a101', 'locations'), ('silver', 'erp_loc_a101', 'locations'),
           ('bronze', 'erp_px_cat_g1v2', 'categories'), ('silver', 'erp_px_cat_g1v2', 'categories'),
           ('gold', 'dim_customers', 'customers'), ('gold', 'dim_products', 'products'), ('gold', 'fact_sales', 'sales')
),
every_row AS (
    SELECT 'records' AS contents, cst_id, cst_key AS key FROM crm_cust_info
    UNION ALL BY NAME SELECT 'customers' AS contents, cst_id, cst_key AS key FROM silver_customers
    UNION ALL BY NAME SELECT 'demographics' AS contents, cid AS key FROM silver_demographics
    UNION ALL BY NAME SELECT 'locations' AS contents, cid AS key FROM silver_locations
    UNION ALL BY NAME SELECT 'sales' AS contents, sls_cust_id FROM crm_sales_details
    UNION ALL BY NAME SELECT 'products' AS contents FROM crm_prd_info
    UNION ALL BY NAME SELECT 'categories' AS contents FROM erp_px_cat_g1v2
),
fates AS (
    SELECT contents,
           coalesce(cst_id IN (FROM purged_ids) OR upper(trim(key, ' ')) IN (FROM purged_keys), false) AS is_deleted,
           sls_cust_id IN (FROM purged_ids) AS is_blanked
    FROM every_row
)
SELECT layer, table_name, count(*) FILTER (is_deleted) AS n_deleted, count(*) FILTER (is_blanked) AS n_blanked,
       count(*) FILTER (NOT is_deleted) AS row_count
FROM places LEFT JOIN fates USING (contents)
GROUP BY layer, table_name
