-- uses: cleaned_sales
SELECT * EXCLUDE (batch_date),
       (raw.sls_due_dt BETWEEN 19000101 AND 20500101) IS FALSE AS bad_due_date,
       (sls_order_dt <= sls_ship_dt AND sls_order_dt <= sls_due_dt) IS FALSE AS bad_date_order,
       (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::BIGINT * sls_price) IS NOT TRUE
           AS bad_amounts
FROM cleaned_sales
WHERE batch_date IS NULL
