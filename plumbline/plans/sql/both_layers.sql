-- uses: silver_clean
SELECT 'bronze' AS layer, * FROM screenings
UNION ALL BY NAME
SELECT 'silver' AS layer, * FROM silver_clean
