-- uses: silver_demographics
SELECT bdate FROM silver_demographics WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-01-01' GROUP BY ALL
