-- uses: judged_lines
SELECT source_path, reason, column_name, count(*) AS n_lines FROM judged_lines GROUP BY ALL
