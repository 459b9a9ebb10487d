-- uses: cleaned_products
SELECT 'prd_cost' AS column_name, raw.prd_cost AS raw_value, prd_cost AS clean_value,
       count(*) AS n_rows
FROM cleaned_products WHERE feed = 'current' GROUP BY ALL
