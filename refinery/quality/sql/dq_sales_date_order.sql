-- uses: flagged_sales
SELECT COLUMNS('^sls_'), TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date FROM flagged_sales WHERE bad_date_order
