-- uses: latest_requests, ranked_pool
WITH RECURSIVE bands AS (
    SELECT student_id, request_id, area_id, track, -1 AS n_rounds,
        rank_lo::HUGEINT + 1000 AS low, rank_hi::HUGEINT - 1000 AS high, 0::BIGINT AS n_programmes
    FROM latest_requests WHERE track IS NOT NULL AND rank_lo <= rank_hi
    UNION ALL
    SELECT student_id, request_id, area_id, track, n_rounds + 1, low - 1000, high + 1000, (
        SELECT count(*) FROM ranked_pool AS p
        WHERE p.area_id = bands.area_id AND p.track = bands.track
            AND pool_rank BETWEEN low - 1000 AND high + 1000)
    FROM bands WHERE n_programmes < 20 AND n_rounds < 100
)
SELECT student_id, request_id, n_rounds, greatest(low, -9223372036854775808)::BIGINT AS final_lo,
    least(high, 9223372036854775807)::BIGINT AS final_hi, n_programmes
FROM bands WHERE n_programmes >= 20 OR n_rounds = 100
