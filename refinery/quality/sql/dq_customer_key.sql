-- uses: silver_customers
SELECT layer, cst_id, count(*) AS n
FROM (SELECT 'bronze' AS layer, cst_id FROM crm_cust_info UNION ALL SELECT 'silver', cst_id FROM silver_customers)
GROUP BY ALL
HAVING count(cst_id) != 1
