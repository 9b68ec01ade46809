-- uses: stratified_split
SELECT id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
           AS weight
FROM stratified_split
WHERE split = 'train'
