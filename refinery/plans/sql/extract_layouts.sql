SELECT source_path, table_name,
       [split_part(field, ' ', 1) FOR field IN string_split(layout, ', ')] AS names,
       [split_part(field, ' ', 2) FOR field IN string_split(layout, ', ')] AS types
FROM (VALUES
    ('crm/cust_info.csv', 'crm_cust_info',
     'cst_id bigint, cst_key text, cst_firstname text, cst_lastname text, cst_marital_status text, '
     || 'cst_gndr text, cst_create_date date'),
    ('crm/prd_info.csv', 'crm_prd_info',
     'prd_id bigint, prd_key text, prd_nm text, prd_cost int, prd_line text, prd_start_dt time, prd_end_dt time'),
    ('crm/sales_details.csv', 'crm_sales_details',
     'sls_ord_num text, sls_prd_key text, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, '
     || 'sls_due_dt int, sls_sales int, sls_quantity int, sls_price int'),
    ('erp/CUST_AZ12.csv', 'erp_cust_az12', 'cid text, bdate date, gen text'),
    ('erp/LOC_A101.csv', 'erp_loc_a101', 'cid text, cntry text'),
    ('erp/PX_CAT_G1V2.csv', 'erp_px_cat_g1v2', 'id text, cat text, subcat text, maintenance text')
) layouts(source_path, table_name, layout)
