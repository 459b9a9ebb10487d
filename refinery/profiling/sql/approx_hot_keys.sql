-- uses: raw_cells
SELECT column_name, value AS key_value, count(*) AS n_rows,
       sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS table_rows
FROM raw_cells
WHERE column_name IN ('cst_id', 'prd_key', 'sls_ord_num', 'sls_prd_key', 'sls_cust_id')
GROUP BY column_name, value
QUALIFY 200 * n_rows >= table_rows
