-- uses: latest_requests, request_matches
SELECT pool_id, p.area_id, p.track, count(student_id) AS n_students,
    CASE WHEN p.seats > 0 THEN count(student_id) / p.seats END AS students_per_seat
FROM programme_pool AS p
LEFT JOIN (SELECT * FROM request_matches SEMI JOIN latest_requests USING (request_id)) USING (pool_id)
GROUP BY pool_id, p.area_id, p.track, p.seats
