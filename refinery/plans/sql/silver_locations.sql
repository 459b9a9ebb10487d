-- uses: cleaned_locations
SELECT cid, cntry, TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date FROM cleaned_locations
