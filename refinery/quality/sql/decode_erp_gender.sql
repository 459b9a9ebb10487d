-- uses: cleaned_demographics
SELECT 'gen' AS column_name, raw.gen AS raw_value, gen AS clean_value,
       count(*) AS n_rows
FROM cleaned_demographics GROUP BY ALL
