-- uses: silver_locations
SELECT min(l.cntry) AS cntry FROM silver_locations l GROUP BY upper(l.cntry) ORDER BY upper(l.cntry)
