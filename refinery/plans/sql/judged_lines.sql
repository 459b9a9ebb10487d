-- uses: extract_layouts
WITH split AS (
    SELECT *, string_split(if(suffix(line_text, chr(13)), line_text[:-2], line_text), ',') AS fields
    FROM extract_lines JOIN extract_layouts USING (source_path)
    WHERE line_no > 1
),
faults AS (
    SELECT file_id, line_no, min(i) AS first_fault
    FROM (SELECT *, trim(fields[i], ' ') AS value FROM (SELECT *, generate_subscripts(names, 1) AS i FROM split))
    WHERE fields[i] != '' AND NOT CASE types[i]
        WHEN 'text' THEN length(fields[i]) <= 50
        WHEN 'int' THEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'date' THEN length(value) = 10 AND try_cast(value AS DATE)::TEXT IS NOT DISTINCT FROM value
        ELSE length(value) IN (10, 19)
             AND left(try_cast(value AS TIMESTAMP)::TEXT, length(value)) IS NOT DISTINCT FROM value
    END
    GROUP BY ALL
)
SELECT source_path, table_name, file_id, line_no, line_text,
       [nullif(field, '') FOR field IN fields] AS f,
       CASE WHEN len(fields) != len(names) THEN 'field_count'
            WHEN types[first_fault] = 'text' THEN 'too_wide'
            WHEN first_fault IS NOT NULL THEN 'bad_type' END AS reason,
       if(len(fields) = len(names), names[first_fault], NULL) AS column_name
FROM split LEFT JOIN faults USING (file_id, line_no)
