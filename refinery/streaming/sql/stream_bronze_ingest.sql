-- uses: extract_layouts, judged_lines
SELECT l.table_name, file_id, count(j.line_no) - count(reason) AS row_count, count(reason) AS rejected
FROM (SELECT DISTINCT source_path, file_id FROM extract_lines)
JOIN extract_layouts l USING (source_path)
LEFT JOIN judged_lines j USING (file_id)
GROUP BY ALL
