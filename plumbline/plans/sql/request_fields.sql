-- uses: served_terms
WITH bodies AS (
    SELECT DISTINCT request_id,
           CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
    FROM score_requests
), members AS (
    SELECT request_id, member.key AS feature, CASE
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN member.value::DOUBLE
        WHEN member.type = 'VARCHAR'
             AND regexp_full_match(member.value ->> '$', '[+-]?(\d+\.?\d*|\.\d+)')
            THEN (member.value ->> '$')::DOUBLE END AS x
    FROM bodies, LATERAL json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
), wanted AS (
    SELECT request_id, object IS NULL AS no_object, unnest(range(1, 10)) AS place FROM bodies
)
SELECT request_id, no_object, place, feature, x,
       coalesce(isfinite(x) AND (x = floor(x) OR feature = 'prior_crime_density'), false) AS passes
FROM wanted JOIN served_terms USING (place) LEFT JOIN members USING (request_id, feature)
