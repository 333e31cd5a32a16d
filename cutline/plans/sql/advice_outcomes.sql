-- uses: latest_requests, request_matches
WITH choices AS (
    SELECT student_id, pool_id, bool_or(reached) AS reached,
        (student_id, pool_id) IN (SELECT (student_id, pool_id) FROM request_matches) AS advised
    FROM filed_choices WHERE pool_id IS NOT NULL GROUP BY student_id, pool_id
)
SELECT area_id, track, count(DISTINCT student_id) AS n_students,
    count(DISTINCT student_id)
        FILTER (student_id IN (SELECT student_id FROM request_matches)) AS n_shortlisted,
    count(DISTINCT student_id) FILTER (pool_id IS NOT NULL) AS n_filed,
    count(DISTINCT student_id) FILTER (advised) AS n_followed,
    count(*) FILTER (advised) AS n_advised, count(*) FILTER (NOT advised) AS n_other,
    avg(reached::INT) FILTER (advised) AS advised_reach_rate,
    avg(reached::INT) FILTER (NOT advised) AS other_reach_rate
FROM latest_requests LEFT JOIN choices USING (student_id)
GROUP BY area_id, track
