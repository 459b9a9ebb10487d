-- uses: silver_categories
SELECT min(c.maintenance) AS maintenance FROM silver_categories c GROUP BY upper(rtrim(c.maintenance, ' '))
