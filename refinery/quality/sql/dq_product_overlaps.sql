-- uses: silver_products
WITH versions AS (
    SELECT upper(rtrim(prd_key, ' ')) AS product_key, prd_start_dt, prd_end_dt
    FROM silver_products
    WHERE prd_start_dt IS NOT NULL AND rtrim(prd_key, ' ') != ''
),
turning_days AS (SELECT DISTINCT product_key, unnest([prd_start_dt, prd_end_dt + 1]) AS day FROM versions),
depths AS (
    SELECT product_key, day, lead(day) OVER (PARTITION BY product_key ORDER BY day) - 1 AS last_day,
           count(*) FILTER (day BETWEEN prd_start_dt AND coalesce(prd_end_dt, day)) AS depth
    FROM turning_days JOIN versions USING (product_key)
    WHERE day IS NOT NULL
    GROUP BY product_key, day
),
runs AS (SELECT *, count(*) FILTER (depth < 2) OVER (PARTITION BY product_key ORDER BY day) AS run FROM depths)
SELECT product_key, min(day) AS from_date, last(last_day ORDER BY day) AS to_date, max(depth) AS max_versions
FROM runs
WHERE depth >= 2
GROUP BY product_key, run
