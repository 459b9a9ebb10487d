SELECT s AS raw, s.sls_ord_num, s.sls_prd_key, s.sls_cust_id,
       if(s.sls_order_dt BETWEEN 1e7 AND 1e8, try_strptime(s.sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
       if(s.sls_ship_dt BETWEEN 1e7 AND 1e8, try_strptime(s.sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
       if(s.sls_due_dt BETWEEN 1e7 AND 1e8, try_strptime(s.sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_due_dt,
       coalesce(abs(s.sls_price) * s.sls_quantity, if(s.sls_sales > 0, s.sls_sales, NULL)) AS sls_sales,
       s.sls_quantity,
       if(s.sls_price > 0, s.sls_price, if(s.sls_quantity != 0, s.sls_sales // s.sls_quantity, NULL)) AS sls_price,
       batch_date
FROM (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM crm_sales_delta) s
