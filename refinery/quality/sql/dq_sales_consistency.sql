-- uses: flagged_sales
SELECT sls_sales, sls_quantity, sls_price FROM flagged_sales WHERE bad_amounts GROUP BY ALL ORDER BY ALL NULLS FIRST
