-- uses: distinct_requests
WITH paused AS (
    SELECT *, epoch_us(submitted_at) - lag(epoch_us(submitted_at)) OVER (
        PARTITION BY student_id ORDER BY submitted_at, request_id) AS pause
    FROM distinct_requests
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (
        PARTITION BY student_id ORDER BY submitted_at, request_id) AS session_no
    FROM paused
)
SELECT student_id, min(submitted_at) AS session_start, max(submitted_at) AS session_end,
    count(*) AS n_requests, count(DISTINCT [rank_lo, rank_hi]) AS n_bands,
    last(request_id ORDER BY submitted_at, request_id) AS last_request_id
FROM numbered GROUP BY student_id, session_no
