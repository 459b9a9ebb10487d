-- uses: cleaned_products
SELECT 'prd_start_dt' AS column_name, raw.prd_start_dt AS raw_value, prd_start_dt AS clean_value,
       count(*) AS n_rows
FROM cleaned_products WHERE feed = 'current' GROUP BY ALL
