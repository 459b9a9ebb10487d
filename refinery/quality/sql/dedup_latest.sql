-- uses: ranked_customers
SELECT COLUMNS('^cst_') FROM ranked_customers WHERE feed = 'current' AND cst_id IS NOT NULL AND place = 1
