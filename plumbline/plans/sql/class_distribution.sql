-- uses: both_layers
SELECT layer, is_violent_recid AS label, count(*) AS n,
       round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY layer), 0) / 10 AS pct
FROM both_layers
GROUP BY layer, is_violent_recid
QUALIFY label IS NOT NULL
