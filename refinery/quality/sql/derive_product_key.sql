-- uses: cleaned_products
SELECT 'prd_key' AS column_name, raw.prd_key AS raw_value, prd_key AS clean_value,
       count(*) AS n_rows
FROM cleaned_products WHERE feed = 'current' GROUP BY ALL
