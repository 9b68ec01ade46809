-- uses: silver_clean
SELECT *, row_number() OVER (ORDER BY id)::INT AS rank_no
FROM silver_clean
QUALIFY rank_no <= 5
