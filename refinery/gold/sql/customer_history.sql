-- uses: ranked_customers
WITH daily AS (
    SELECT DISTINCT ON (cst_id, cst_create_date)
           cst_id, cst_create_date AS valid_from,
           {'cst_key': cst_key, 'cst_firstname': clean_firstname, 'cst_lastname': clean_lastname,
            'cst_marital_status': clean_marital_status, 'cst_gndr': clean_gndr} AS record
    FROM ranked_customers
    WHERE feed = 'current' AND cst_id IS NOT NULL AND cst_create_date IS NOT NULL
    ORDER BY place
),
changed AS (
    SELECT * FROM daily QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY cst_id ORDER BY valid_from)
)
SELECT cst_id, record.*, valid_from, lead(valid_from) OVER (PARTITION BY cst_id ORDER BY valid_from) - 1 AS valid_to
FROM changed
