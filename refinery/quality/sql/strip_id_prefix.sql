-- uses: cleaned_demographics
SELECT 'cid' AS column_name, raw.cid AS raw_value, cid AS clean_value,
       count(*) AS n_rows
FROM cleaned_demographics GROUP BY ALL
