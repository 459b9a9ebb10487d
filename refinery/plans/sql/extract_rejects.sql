-- uses: judged_lines
SELECT source_path, file_id, line_no, reason, column_name, line_text FROM judged_lines WHERE reason IS NOT NULL
