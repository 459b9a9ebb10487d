-- uses: cleaned_products
SELECT * EXCLUDE (feed, raw, batch_date), TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date
FROM cleaned_products
WHERE feed = 'current'
