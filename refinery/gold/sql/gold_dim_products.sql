-- uses: silver_products, silver_categories
WITH labels AS (
    SELECT DISTINCT ON (key) upper(rtrim(id, ' ')) AS key, cat, subcat, maintenance
    FROM silver_categories
    ORDER BY cat NULLS LAST, subcat NULLS LAST, maintenance NULLS LAST
)
SELECT row_number() OVER (
           ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST, prd_key NULLS FIRST,
                    prd_nm NULLS FIRST, prd_cost, prd_line, prd_end_dt NULLS FIRST
       ) AS product_sk,
       * EXCLUDE (dwh_create_date, key), prd_end_dt IS NULL AS is_current
FROM silver_products LEFT JOIN labels ON upper(rtrim(cat_id, ' ')) = key
