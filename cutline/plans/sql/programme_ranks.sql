-- Each programme's rank per year: the best positive rank of its lowest cutoff.
SELECT area_id, exam_year, track, school_name, major_name, min(score_rank) AS score_rank
FROM (
    SELECT area_id, exam_year, track, school_name, major_name, min(cutoff_score) AS score
    FROM cutoff_scores WHERE school_name IS NOT NULL AND major_name IS NOT NULL GROUP BY ALL
) JOIN score_ranks USING (area_id, exam_year, track, score)
WHERE score_rank > 0 GROUP BY ALL
