-- uses: distinct_requests, request_matches
SELECT request_id, count(pool_id) AS n_programmes, coalesce(sum(seats), 0)::BIGINT AS total_seats,
    CASE WHEN r.student_rank IS NOT NULL
        THEN count(*) FILTER (pool_rank < r.student_rank) END AS n_reach,
    CASE WHEN r.student_rank IS NOT NULL
        THEN count(*) FILTER (pool_rank >= r.student_rank) END AS n_safety
FROM distinct_requests AS r LEFT JOIN request_matches USING (request_id)
GROUP BY request_id, r.student_rank
