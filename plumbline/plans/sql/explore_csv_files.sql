-- uses: bronze_ingest, csv_schema_inference
WITH size AS (
    SELECT count(*) AS n, count(*) FILTER (is_violent_recid = 1) AS positives FROM bronze_ingest
), fields AS (
    SELECT *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM bronze_ingest)
          ON COLUMNS(*) INTO NAME column_name VALUE readable)
    JOIN csv_schema_inference USING (column_name)
), races AS (
    SELECT race, avg(is_violent_recid) AS outcome_rate,
           avg(if(v_decile_score >= 5, 1, 0)) FILTER (is_violent_recid = 0) AS fpr
    FROM bronze_ingest WHERE race IS NOT NULL GROUP BY race
), correlations AS (
    SELECT unnest(['age', 'juv_fel_count', 'juv_misd_count', 'priors_count14', 'v_decile_score'])
               AS name,
           unnest([corr(age, y), corr(juv_fel_count, y), corr(juv_misd_count, y),
                   corr(priors_count14, y), corr(v_decile_score, y)]) AS r
    FROM (SELECT *, is_violent_recid AS y FROM bronze_ingest)
)
SELECT 'shape' AS section, 'rows' AS item, n::DOUBLE AS figure FROM size
UNION ALL SELECT 'shape', 'columns', count(*) FROM fields
UNION ALL SELECT 'label', 'positive_pct', 100 * positives / nullif(n, 0) FROM size
UNION ALL SELECT 'missing', column_name, n - readable FROM fields, size WHERE readable < n
UNION ALL SELECT 'unreadable', column_name, filled - readable FROM fields WHERE readable < filled
UNION ALL SELECT 'outcome_rate', race, outcome_rate FROM races
UNION ALL SELECT 'baseline_fpr', race, coalesce(fpr, 0) FROM races
UNION ALL SELECT 'label_correlation', name, if(isnan(r), NULL, r) FROM correlations
