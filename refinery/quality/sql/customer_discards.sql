-- uses: ranked_customers
WITH records AS (
    SELECT *, (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date) AS record
    FROM ranked_customers WHERE feed = 'current'
)
SELECT r.cst_id, r.cst_key, r.cst_firstname, r.cst_lastname, r.cst_marital_status, r.cst_gndr, r.cst_create_date,
       CASE WHEN r.cst_id IS NULL THEN 'null_id'
            WHEN r.record IS NOT DISTINCT FROM kept.record THEN 'repeat'
            WHEN r.cst_create_date IS NOT DISTINCT FROM kept.cst_create_date THEN 'tie'
            ELSE 'older' END AS reason,
       kept.cst_create_date AS kept_create_date
FROM records r LEFT JOIN records kept ON r.cst_id = kept.cst_id AND kept.place = 1
WHERE r.cst_id IS NULL OR r.place > 1
