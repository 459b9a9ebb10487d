-- uses: silver_row_counts
SELECT *, if(row_count > 0, TIMESTAMP '2025-01-01 12:00:00', NULL) AS dwh_create_date FROM silver_row_counts
