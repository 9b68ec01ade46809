SELECT run_id, intercept, generate_subscripts(features, 1) AS place, unnest(features) AS feature,
       unnest(means) AS mean, unnest(scales) AS scale, unnest(coefs) AS coef
FROM saved_models
