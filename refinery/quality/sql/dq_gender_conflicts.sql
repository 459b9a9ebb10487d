-- uses: silver_customers, silver_demographics
SELECT cst_id, cst_gndr, count(*) FILTER (gen = 'Female') AS erp_female, count(*) FILTER (gen = 'Male') AS erp_male
FROM silver_customers JOIN silver_demographics ON nullif(upper(rtrim(cst_key, ' ')), '') = upper(rtrim(cid, ' '))
GROUP BY cst_id, cst_gndr
HAVING list_has_all(list(gen) || [cst_gndr], ['Female', 'Male'])
