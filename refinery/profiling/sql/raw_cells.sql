SELECT table_name, name AS column_name, value[1] AS value, value[2] AS data_type
FROM (
    SELECT 'crm_cust_info' AS table_name, *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT, typeof(COLUMNS(*))] FROM crm_cust_info) ON COLUMNS(*))
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT, typeof(COLUMNS(*))] FROM crm_prd_info) ON COLUMNS(*))
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT, typeof(COLUMNS(*))] FROM crm_sales_details) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_cust_az12' AS table_name, *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT, typeof(COLUMNS(*))] FROM erp_cust_az12) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_loc_a101' AS table_name, *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT, typeof(COLUMNS(*))] FROM erp_loc_a101) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_px_cat_g1v2' AS table_name, *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT, typeof(COLUMNS(*))] FROM erp_px_cat_g1v2) ON COLUMNS(*))
)
