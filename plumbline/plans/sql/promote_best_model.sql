-- uses: score_saved_model, stratified_split, request_values, model_terms
WITH steps AS (
    SELECT run_id, round(margin, 9) AS score, sum(label) AS positives, sum(1 - label) AS negatives
    FROM score_saved_model JOIN stratified_split USING (id)
    WHERE split = 'test'
    GROUP BY run_id, score
), aucs AS (
    SELECT run_id, sum(positives * beaten) / nullif(sum(positives) * sum(negatives), 0) AS roc_auc
    FROM (SELECT *, sum(negatives) OVER (PARTITION BY run_id ORDER BY score) - negatives / 2 AS beaten
          FROM steps)
    GROUP BY run_id
), versions AS (
    SELECT run_id, roc_auc,
           row_number() OVER (ORDER BY run_id <> 'linear_live', started_at, run_id)::INT AS version_no
    FROM saved_models LEFT JOIN model_runs USING (run_id) LEFT JOIN aucs USING (run_id)
), contests AS (
    SELECT *, version_no = 1 OR coalesce(roc_auc > max(roc_auc) OVER (
        ORDER BY version_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS promoted
    FROM versions
), rivals AS (
    SELECT *, (SELECT arg_max(run_id, version_no) FROM contests AS earlier
               WHERE promoted AND earlier.version_no < contests.version_no) AS rival_run_id
    FROM contests
), decisions AS (
    SELECT run_id, request_id,
           1 / (1 + exp(-intercept - sum(coef * (x - mean) / scale))) >= 0.5 AS flagged
    FROM request_values JOIN model_terms USING (feature)
    GROUP BY run_id, request_id, intercept
)
SELECT rivals.run_id, version_no, roc_auc, promoted, rival_run_id,
       version_no = (SELECT max(version_no) FROM contests WHERE promoted) AS is_champion,
       count(*) FILTER (own.flagged) AS high_risk,
       if(version_no > 1, count(*) FILTER (own.flagged <> other.flagged), NULL) AS flipped
FROM rivals
LEFT JOIN decisions AS own ON own.run_id = rivals.run_id
LEFT JOIN decisions AS other ON other.run_id = rival_run_id AND other.request_id = own.request_id
GROUP BY rivals.run_id, version_no, roc_auc, promoted, rival_run_id
