-- uses: cleaned_sales
SELECT * EXCLUDE (raw)
FROM cleaned_sales
QUALIFY sls_ord_num IS NULL
     OR batch_date IS NOT DISTINCT FROM max(batch_date) OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')))
