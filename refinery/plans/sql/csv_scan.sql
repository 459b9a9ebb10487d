-- uses: judged_lines
SELECT source_path, file_id, line_no, [coalesce(field, '') FOR field IN f] AS fields FROM judged_lines
