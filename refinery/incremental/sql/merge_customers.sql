-- uses: ranked_customers
SELECT DISTINCT ON (cst_id)
       cst_id, cst_key, clean_firstname AS cst_firstname, clean_lastname AS cst_lastname,
       clean_marital_status AS cst_marital_status, clean_gndr AS cst_gndr, cst_create_date, batch_date
FROM ranked_customers
WHERE feed != 'next' AND cst_id IS NOT NULL AND place = 1
ORDER BY cst_create_date DESC NULLS LAST, batch_date DESC NULLS LAST
