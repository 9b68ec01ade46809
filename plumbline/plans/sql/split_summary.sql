-- uses: stratified_split
SELECT split, count(*) AS n, count(*) FILTER (label = 1) AS positives,
       round_even(1000 * positives / n, 0) / 1000 AS positive_rate
FROM stratified_split
GROUP BY split
