-- uses: cleaned_sales
SELECT 'sls_order_dt' AS column_name, raw.sls_order_dt AS raw_value, sls_order_dt AS clean_value,
       count(*) AS n_rows
FROM cleaned_sales WHERE batch_date IS NULL GROUP BY ALL
UNION ALL
SELECT 'sls_ship_dt' AS column_name, raw.sls_ship_dt AS raw_value, sls_ship_dt AS clean_value,
       count(*) AS n_rows
FROM cleaned_sales WHERE batch_date IS NULL GROUP BY ALL
UNION ALL
SELECT 'sls_due_dt' AS column_name, raw.sls_due_dt AS raw_value, sls_due_dt AS clean_value,
       count(*) AS n_rows
FROM cleaned_sales WHERE batch_date IS NULL GROUP BY ALL
