-- uses: distinct_requests, latest_requests
SELECT student_id, request_id, area_id, track, student_rank, rank_lo, rank_hi, submitted_at, n_requests
FROM latest_requests
JOIN (SELECT student_id, count(*) AS n_requests FROM distinct_requests GROUP BY ALL) USING (student_id)
