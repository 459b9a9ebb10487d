-- uses: raw_cells
WITH counted AS (
    SELECT table_name, column_name, value, count(*) AS n,
           if(data_type IN ('INTEGER', 'BIGINT'), try_cast(value AS BIGINT), 0) AS number
    FROM raw_cells
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows, sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
       count(value) AS n_distinct,
       first(value ORDER BY number, value) FILTER (value IS NOT NULL) AS min_value,
       last(value ORDER BY number, value) FILTER (value IS NOT NULL) AS max_value,
       first(value ORDER BY n DESC, number, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, n)) AS top_count
FROM counted
GROUP BY ALL
