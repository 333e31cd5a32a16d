SELECT area_id, exam_year, track, school_name, major_name, count(*) AS n_rows,
    min(cutoff_score) AS min_score, max(cutoff_score) AS max_score,
    count(DISTINCT [cutoff_score]) = 1 AS is_copy
FROM cutoff_scores WHERE school_name IS NOT NULL AND major_name IS NOT NULL
GROUP BY ALL HAVING n_rows > 1
