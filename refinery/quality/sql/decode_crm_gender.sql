-- uses: ranked_customers
SELECT 'cst_gndr' AS column_name, cst_gndr AS raw_value, clean_gndr AS clean_value,
       count(*) AS n_rows
FROM ranked_customers WHERE feed = 'current' GROUP BY ALL
