-- uses: silver_customers, silver_demographics, silver_locations
SELECT row_number() OVER (ORDER BY cst_id) AS customer_sk,
       cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_create_date,
       coalesce(nullif(cst_gndr, 'n/a'), min(nullif(gen, 'n/a')), 'n/a') AS gender,
       max(bdate) AS birth_date,
       coalesce(min(nullif(cntry, 'n/a')), 'n/a') AS country
FROM (SELECT *, nullif(upper(rtrim(cst_key, ' ')), '') AS key FROM silver_customers)
LEFT JOIN silver_demographics d ON key = upper(rtrim(d.cid, ' '))
LEFT JOIN silver_locations l ON key = upper(rtrim(l.cid, ' '))
GROUP BY cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_create_date, cst_gndr
