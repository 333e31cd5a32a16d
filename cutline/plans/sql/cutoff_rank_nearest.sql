-- uses: listed_ranks
SELECT c.*, r.score AS matched_score, r.score_rank
FROM cutoff_scores AS c
ASOF LEFT JOIN listed_ranks AS r ON r.area_id = c.area_id AND r.exam_year = c.exam_year
    AND r.track = c.track AND c.cutoff_score <= r.score
