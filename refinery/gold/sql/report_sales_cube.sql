-- uses: gold_fact_sales
WITH lines AS (
    SELECT year(sls_order_dt)::INTEGER AS order_year, coalesce(upper(trim(country, ' ')), 'N/A') AS country,
           coalesce(upper(trim(cat, ' ')), 'N/A') AS category, sls_ord_num, customer_sk, sls_sales
    FROM gold_fact_sales
    LEFT JOIN gold_dim_customers USING (customer_sk)
    LEFT JOIN gold_dim_products USING (product_sk)
)
SELECT grouping(order_year, country, category)::INTEGER AS rolled_up, order_year, country, category,
       count(*) AS n_lines, count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS n_orders,
       count(DISTINCT customer_sk) AS n_customers, sum(coalesce(sls_sales, 0))::BIGINT AS amount
FROM lines
GROUP BY CUBE (order_year, country, category)
HAVING n_lines > 0
