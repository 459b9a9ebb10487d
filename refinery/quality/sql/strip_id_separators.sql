-- uses: cleaned_locations
SELECT 'cid' AS column_name, raw.cid AS raw_value, cid AS clean_value,
       count(*) AS n_rows
FROM cleaned_locations GROUP BY ALL
