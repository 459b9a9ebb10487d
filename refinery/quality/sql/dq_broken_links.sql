-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations, silver_categories
WITH referrers(link, key) AS (
    SELECT 'sales_customer', sls_cust_id::TEXT FROM silver_sales
    UNION ALL SELECT 'sales_product', sls_prd_key FROM silver_sales
    UNION ALL SELECT 'product_category', cat_id FROM silver_products
    UNION ALL SELECT 'demographics_customer', cid FROM silver_demographics
    UNION ALL SELECT 'location_customer', cid FROM silver_locations
),
targets(link, key) AS (
    SELECT 'sales_customer', cst_id::TEXT FROM silver_customers
    UNION ALL SELECT 'sales_product', prd_key FROM silver_products
    UNION ALL SELECT 'product_category', id FROM silver_categories
    UNION ALL SELECT unnest(['demographics_customer', 'location_customer']), cst_key FROM silver_customers
)
SELECT r.link, upper(rtrim(r.key, ' ')) AS key_value, count(*) AS n_rows
FROM referrers r ANTI JOIN targets t ON r.link = t.link AND upper(rtrim(r.key, ' ')) = upper(rtrim(t.key, ' '))
GROUP BY ALL
