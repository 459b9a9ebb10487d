-- uses: ranked_customers
SELECT 'cst_firstname' AS column_name, cst_firstname AS raw_value, clean_firstname AS clean_value,
       count(*) AS n_rows
FROM ranked_customers WHERE feed = 'current' GROUP BY ALL
UNION ALL
SELECT 'cst_lastname' AS column_name, cst_lastname AS raw_value, clean_lastname AS clean_value,
       count(*) AS n_rows
FROM ranked_customers WHERE feed = 'current' GROUP BY ALL
