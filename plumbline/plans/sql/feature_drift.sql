-- uses: model_values, request_values
WITH placed AS (
    SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM model_values
), cuts AS (
    SELECT feature, list(DISTINCT x) AS points, len(points) + 1 AS bins
    FROM placed
    WHERE list_contains([(k * n + 9) // 10 FOR k IN range(1, 10)], place)
    GROUP BY feature
), sides AS (
    SELECT NULL::DATE AS month_start, feature, x FROM model_values
    UNION ALL
    SELECT date_trunc('month', sent_at)::DATE, feature, x FROM request_values
), shares AS (
    SELECT month_start, feature, bins, bin_no, count(*) AS n,
           (count(*) FILTER (own_bin = bin_no) + 0.5) / (count(*) + 0.5 * bins) AS share
    FROM (
        SELECT *, len([p FOR p IN points IF p < x]) AS own_bin, unnest(range(bins)) AS bin_no
        FROM sides JOIN cuts USING (feature))
    GROUP BY month_start, feature, bins, bin_no
)
SELECT live.month_start, feature, live.n AS requests, live.bins::INT AS bins,
       sum((live.share - model.share) * ln(live.share / model.share)) AS psi
FROM shares AS live JOIN shares AS model USING (feature, bin_no)
WHERE live.month_start IS NOT NULL AND model.month_start IS NULL
GROUP BY ALL
