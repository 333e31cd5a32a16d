SELECT *, rank() OVER (PARTITION BY area_id, exam_year, track ORDER BY min_score DESC)::INT AS standing
FROM (
    SELECT area_id, exam_year, track,
        regexp_replace(school_name, '[(\[（【][^)\]）】\n]*[)\]）】]', '', 'g') AS clean_name,
        count(*) AS n_cutoffs, min(cutoff_score) AS min_score, median(cutoff_score) AS median_score,
        max(cutoff_score) AS max_score,
        first(major_name ORDER BY cutoff_score, major_name NULLS LAST) AS easiest_major
    FROM cutoff_scores WHERE school_name IS NOT NULL AND cutoff_score IS NOT NULL GROUP BY ALL
)
