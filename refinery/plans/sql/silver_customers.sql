-- uses: ranked_customers
SELECT cst_id, cst_key, clean_firstname AS cst_firstname, clean_lastname AS cst_lastname,
       clean_marital_status AS cst_marital_status, clean_gndr AS cst_gndr, cst_create_date,
       TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date
FROM ranked_customers
WHERE feed = 'current' AND cst_id IS NOT NULL AND place = 1
