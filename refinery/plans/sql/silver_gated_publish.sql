-- uses: silver_row_counts, dq_report
SELECT table_name, row_count AS staged_rows,
       coalesce(sum(n_rows) FILTER (kind = 'violation'), 0)::BIGINT AS findings,
       100 * findings <= 2 * staged_rows AS published,
       if(published, staged_rows, 0) AS visible_rows
FROM silver_row_counts JOIN dq_report USING (table_name)
GROUP BY table_name, row_count
