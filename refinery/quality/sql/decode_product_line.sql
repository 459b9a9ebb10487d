-- uses: cleaned_products
SELECT 'prd_line' AS column_name, raw.prd_line AS raw_value, prd_line AS clean_value,
       count(*) AS n_rows
FROM cleaned_products WHERE feed = 'current' GROUP BY ALL
