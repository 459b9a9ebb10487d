-- uses: cleaned_products
SELECT 'cat_id' AS column_name, raw.prd_key AS raw_prd_key, cat_id AS clean_value,
       count(*) AS n_rows
FROM cleaned_products WHERE feed = 'current' GROUP BY ALL
