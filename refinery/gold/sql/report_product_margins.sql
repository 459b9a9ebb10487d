-- uses: gold_fact_sales
WITH totals AS (
    SELECT upper(rtrim(cat_id, ' ')) AS category_id, upper(rtrim(prd_key, ' ')) AS product_key,
           count(*) AS n_lines, sum(coalesce(sls_sales, 0))::BIGINT AS amount,
           count(sls_sales - cost) FILTER (prd_cost > 0) AS n_costed,
           coalesce(sum(sls_sales - cost) FILTER (prd_cost > 0), 0)::BIGINT AS margin
    FROM gold_fact_sales JOIN gold_dim_products USING (product_sk)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY category_id ORDER BY margin DESC) AS margin_rank,
       amount / nullif(sum(amount) OVER (PARTITION BY category_id), 0) AS amount_share
FROM totals
