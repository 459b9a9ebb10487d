-- uses: gold_dim_customers
WITH people AS (
    SELECT cst_id, birth_date, [upper(cst_firstname), upper(cst_lastname)] AS names
    FROM gold_dim_customers
    WHERE cst_firstname != '' AND cst_lastname != '' AND birth_date >= DATE '1924-01-01'
),
-- The built-in edit distance counts bytes, so one edit is spelled out in code points.
compared AS (
    SELECT a.cst_id AS cst_id_a, b.cst_id AS cst_id_b, birth_date,
           unnest(a.names) AS x, unnest(b.names) AS y, unnest([1, 2]) AS place
    FROM people a JOIN people b USING (birth_date)
    WHERE a.cst_id < b.cst_id
)
SELECT cst_id_a, cst_id_b, birth_date,
       bool_or(place = 1 AND x != y)::INTEGER AS first_distance,
       bool_or(place = 2 AND x != y)::INTEGER AS last_distance
FROM compared
WHERE list_bool_or([
    x[:i] = y[:i] AND (x[i + 2:] = y[i + 2:] OR x[i + 1:] = y[i + 2:] OR x[i + 2:] = y[i + 1:])
    FOR i IN range(length(x) + 1)
])
GROUP BY ALL
HAVING count(*) = 2
