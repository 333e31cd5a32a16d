-- uses: track_plans
SELECT p.*, c.cutoff_score, r.score_rank
FROM track_plans AS p
LEFT JOIN cutoff_scores AS c ON c.area_id = p.area_id AND c.track = p.track
    AND c.exam_year = p.exam_year::BIGINT - 1
    AND c.school_name = p.school_name AND c.major_name = p.major_name
LEFT JOIN score_ranks AS r ON r.area_id = p.area_id AND r.track = p.track
    AND r.exam_year = p.exam_year::BIGINT - 1 AND r.score = c.cutoff_score
