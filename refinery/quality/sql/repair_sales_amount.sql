-- uses: cleaned_sales
SELECT 'sls_sales' AS column_name, raw.sls_sales AS raw_sls_sales, raw.sls_quantity AS raw_sls_quantity,
       raw.sls_price AS raw_sls_price, sls_sales AS clean_value,
       count(*) AS n_rows
FROM cleaned_sales WHERE batch_date IS NULL GROUP BY ALL
