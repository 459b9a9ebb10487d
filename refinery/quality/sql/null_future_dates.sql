-- uses: cleaned_demographics
SELECT 'bdate' AS column_name, raw.bdate AS raw_value, bdate AS clean_value,
       count(*) AS n_rows
FROM cleaned_demographics GROUP BY ALL
