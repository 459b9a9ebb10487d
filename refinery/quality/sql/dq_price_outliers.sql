-- uses: silver_sales
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_price,
       quantile_disc(sls_price, 0.5) OVER (PARTITION BY upper(rtrim(sls_prd_key, ' '))) AS median_price
FROM silver_sales
WHERE sls_price > 0 AND sls_prd_key IS NOT NULL
QUALIFY sls_price > 5 * median_price::BIGINT OR 5 * sls_price::BIGINT < median_price
