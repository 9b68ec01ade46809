-- uses: request_fields
SELECT request_id, court_id, sent_at, place, feature, x
FROM request_fields
JOIN (SELECT DISTINCT request_id, court_id, sent_at FROM score_requests) USING (request_id)
QUALIFY bool_and(passes) OVER (PARTITION BY request_id)
