-- uses: ranked_customers
SELECT 'cst_marital_status' AS column_name, cst_marital_status AS raw_value, clean_marital_status AS clean_value,
       count(*) AS n_rows
FROM ranked_customers WHERE feed = 'current' GROUP BY ALL
