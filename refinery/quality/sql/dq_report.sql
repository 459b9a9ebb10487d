-- uses: dq_customer_key, dq_customer_key_spaces, dq_marital_status_domain
-- uses: dq_product_key, dq_product_name_spaces, dq_product_cost, dq_product_line_domain, dq_product_date_order
-- uses: dq_raw_due_date, dq_sales_date_order, dq_sales_consistency
-- uses: dq_birthdate_range, dq_gender_domain
-- uses: dq_country_domain
-- uses: dq_category_spaces, dq_maintenance_domain
SELECT check_name, table_name, if(suffix(check_name, '_domain'), 'profile', 'violation') AS kind, n_rows,
       if(kind = 'violation', n_rows = 0, NULL) AS passed
FROM (VALUES
    ('dq_customer_key', 'crm_cust_info', (SELECT count(*) FROM dq_customer_key WHERE layer = 'silver')),
    ('dq_customer_key_spaces', 'crm_cust_info', (SELECT count(*) FROM dq_customer_key_spaces)),
    ('dq_marital_status_domain', 'crm_cust_info', (SELECT count(*) FROM dq_marital_status_domain)),
    ('dq_product_key', 'crm_prd_info', (SELECT count(*) FROM dq_product_key)),
    ('dq_product_name_spaces', 'crm_prd_info', (SELECT count(*) FROM dq_product_name_spaces)),
    ('dq_product_cost', 'crm_prd_info', (SELECT count(*) FROM dq_product_cost)),
    ('dq_product_line_domain', 'crm_prd_info', (SELECT count(*) FROM dq_product_line_domain)),
    ('dq_product_date_order', 'crm_prd_info', (SELECT count(*) FROM dq_product_date_order)),
    ('dq_raw_due_date', 'crm_sales_details', (SELECT count(*) FROM dq_raw_due_date)),
    ('dq_sales_date_order', 'crm_sales_details', (SELECT count(*) FROM dq_sales_date_order)),
    ('dq_sales_consistency', 'crm_sales_details', (SELECT count(*) FROM dq_sales_consistency)),
    ('dq_birthdate_range', 'erp_cust_az12', (SELECT count(*) FROM dq_birthdate_range)),
    ('dq_gender_domain', 'erp_cust_az12', (SELECT count(*) FROM dq_gender_domain)),
    ('dq_country_domain', 'erp_loc_a101', (SELECT count(*) FROM dq_country_domain)),
    ('dq_category_spaces', 'erp_px_cat_g1v2', (SELECT count(*) FROM dq_category_spaces)),
    ('dq_maintenance_domain', 'erp_px_cat_g1v2', (SELECT count(*) FROM dq_maintenance_domain))
) checks(check_name, table_name, n_rows)
