-- uses: eligible_plans, track_lines
WITH placed AS (
    SELECT area_id, exam_year, track, score, candidates, 0 AS seats FROM track_lines
    UNION ALL
    SELECT area_id, exam_year, track, (
        SELECT min(cutoff_score) FROM cutoff_scores AS c
        WHERE c.area_id = p.area_id AND c.track = p.track AND c.exam_year = p.exam_year::BIGINT - 1
            AND c.school_name = p.school_name AND c.major_name = p.major_name
    ), 0, coalesce(seats, 0) FROM eligible_plans AS p
), buckets AS (
    SELECT area_id, exam_year, track, score // 5 * 5 AS bucket,
        sum(candidates)::BIGINT AS candidates, sum(seats)::BIGINT AS total_seats
    FROM placed WHERE score >= 300 GROUP BY ALL
)
SELECT *, (sum(candidates) OVER higher)::BIGINT AS cum_candidates,
    (sum(total_seats) OVER higher)::BIGINT AS cum_seats
FROM buckets WINDOW higher AS (PARTITION BY area_id, exam_year, track ORDER BY bucket DESC)
