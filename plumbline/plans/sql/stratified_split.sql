-- uses: assemble_features
WITH classes AS (
    SELECT label, count(*) AS size, sum(count(*)) OVER () AS n, (n + 4) // 5 AS places
    FROM assemble_features
    GROUP BY label
), quotas AS (
    SELECT label,
           places * size // n + (row_number() OVER (ORDER BY places * size % n DESC, label)
                                 <= places - sum(places * size // n) OVER ())::INT AS quota
    FROM classes
)
SELECT id, label, race,
       if(row_number() OVER (PARTITION BY label ORDER BY md5('42:' || id), id) <= quota,
          'test', 'train') AS split
FROM assemble_features JOIN quotas USING (label)
