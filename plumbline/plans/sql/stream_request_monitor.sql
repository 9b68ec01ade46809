-- uses: request_probabilities
SELECT court_id, sent_at::DATE AS sent_date, count(*) AS requests,
       count(*) - count(probability) AS rejected, count(*) FILTER (probability >= 0.5) AS high_risk,
       avg(probability) AS mean_probability
FROM (SELECT DISTINCT request_id, court_id, sent_at FROM score_requests)
LEFT JOIN request_probabilities USING (request_id)
GROUP BY ALL
