-- uses: gold_dim_products
WITH counted AS (
    SELECT *
    FROM (SELECT *, last_day(DATE '2020-01-01' + to_months(unnest(range(60)))) AS month_end FROM gold_dim_products)
    WHERE rtrim(prd_key, ' ') != ''
      AND month_end BETWEEN coalesce(prd_start_dt, month_end) AND coalesce(prd_end_dt, month_end)
    QUALIFY product_sk = max(product_sk) OVER (PARTITION BY month_end, upper(rtrim(prd_key, ' ')))
)
SELECT month_end, prd_line, count(*) AS n_products,
       count(*) FILTER (last_day(prd_start_dt) = month_end) AS n_started,
       avg(prd_cost) FILTER (prd_cost > 0) AS mean_cost
FROM counted
GROUP BY ALL
