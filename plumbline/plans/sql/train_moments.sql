-- uses: model_values, stratified_split
SELECT feature, avg(x) AS train_mean, coalesce(nullif(stddev_pop(x), 0), 1) AS train_scale
FROM model_values JOIN stratified_split USING (id)
WHERE split = 'train'
GROUP BY feature
