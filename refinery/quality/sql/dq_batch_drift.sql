WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, batch_date, unnest(['cst_marital_status', 'cst_gndr']) AS column_name,
           unnest([cst_marital_status, cst_gndr]) AS value
    FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta)
    UNION ALL
    SELECT 'crm_prd_info', batch_date, unnest(['prd_line', 'prd_cost']), unnest([prd_line, prd_cost::TEXT])
    FROM (FROM crm_prd_info UNION ALL BY NAME FROM crm_prd_delta)
    UNION ALL
    SELECT 'crm_sales_details', batch_date, unnest(['sls_sales', 'sls_quantity', 'sls_price']),
           unnest([sls_sales, sls_quantity, sls_price])::TEXT
    FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_delta)
),
batches AS (SELECT DISTINCT table_name, batch_date AS day FROM cells WHERE batch_date IS NOT NULL),
paired AS (
    SELECT table_name, day, column_name, value, count(batch_date) AS n, count(*) - count(batch_date) AS base_n
    FROM cells JOIN batches USING (table_name)
    WHERE batch_date IS NULL OR batch_date = day
    GROUP BY ALL
),
gaps AS (
    SELECT *, if(value IS NULL, NULL, n / nullif(sum(n) OVER alike, 0) - base_n / nullif(sum(base_n) OVER alike, 0)) AS gap,
           if(value IS NULL, NULL, sum(n) OVER so_far / nullif(sum(n) OVER alike, 0)
                                   - sum(base_n) OVER so_far / nullif(sum(base_n) OVER alike, 0)) AS running_gap
    FROM paired
    WINDOW alike AS (PARTITION BY day, column_name, value IS NULL),
           so_far AS (PARTITION BY day, column_name, value IS NULL ORDER BY try_cast(value AS INTEGER))
)
SELECT table_name, day AS batch_date, column_name, sum(n)::BIGINT AS n_rows,
       sum(if(value IS NOT NULL AND base_n = 0, n, 0))::BIGINT AS n_unseen,
       sum(if(value IS NULL, n, 0)) / sum(n) AS null_share,
       sum(if(value IS NULL, base_n, 0)) / nullif(sum(base_n), 0) AS base_null_share,
       if(column_name IN ('cst_marital_status', 'cst_gndr', 'prd_line'), sum(abs(gap)) / 2, max(abs(running_gap)))
           AS distance
FROM gaps
GROUP BY table_name, day, column_name
