-- uses: cleaned_sales
SELECT * EXCLUDE (raw, batch_date), TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date
FROM cleaned_sales
WHERE batch_date IS NULL
