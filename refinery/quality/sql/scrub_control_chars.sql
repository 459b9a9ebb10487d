-- uses: cleaned_locations
SELECT 'cntry' AS column_name, raw.cntry AS raw_value, scrubbed AS clean_value,
       count(*) AS n_rows
FROM cleaned_locations GROUP BY ALL
