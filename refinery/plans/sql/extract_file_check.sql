-- uses: extract_layouts
SELECT source_path, file_id,
       bool_or(lower(regexp_replace(line_text, '^\x{FEFF}|\r$| ', '', 'g')) = array_to_string(names, ','))
           FILTER (line_no = 1) AS header_ok,
       count(*) - 1 AS data_lines,
       count(*) FILTER (line_no > 1 AND suffix(line_text, chr(13))) AS cr_lines,
       if(count(names) = 0, NULL, count(*) FILTER (line_no > 1 AND len(string_split(line_text, ',')) != len(names)))
           AS misshapen_lines,
       coalesce(max(length(line_text)) FILTER (line_no > 1), 0)::INTEGER AS longest_line
FROM extract_lines LEFT JOIN extract_layouts USING (source_path)
GROUP BY source_path, file_id
