-- uses: request_fields
SELECT request_id, bool_and(passes) AS is_valid,
       if(no_object, 'body',
          coalesce(string_agg(feature, ',' ORDER BY place) FILTER (NOT passes), '')) AS bad_fields
FROM request_fields
GROUP BY request_id, no_object
