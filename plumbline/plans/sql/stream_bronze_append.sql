-- uses: csv_values
SELECT file_id, count(*) AS n, count(ints[19]) AS labelled, count(ints[5]) AS with_age,
       min(dates[3]) AS first_date, max(dates[3]) AS last_date
FROM csv_values
GROUP BY file_id
