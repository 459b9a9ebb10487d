-- uses: silver_demographics
SELECT gen FROM silver_demographics GROUP BY ALL
