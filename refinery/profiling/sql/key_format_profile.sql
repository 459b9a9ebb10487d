-- uses: raw_cells
SELECT table_name, column_name,
       value.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g').regexp_replace('[a-z]', 'a', 'g')
           AS pattern,
       count(*) AS n_rows, min(value) AS example
FROM raw_cells
WHERE column_name IN ('cst_key', 'prd_key', 'sls_ord_num', 'sls_prd_key', 'cid', 'id')
GROUP BY ALL
