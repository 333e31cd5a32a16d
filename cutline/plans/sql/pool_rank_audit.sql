-- uses: ranked_pool, programme_ranks
SELECT pool_id, area_id, track, school_name, major_name, last_year_rank,
    exam_year AS published_year, score_rank AS published_rank,
    CASE WHEN pool_rank IS NULL THEN 'not_a_number'
        WHEN pool_rank > score_rank::DOUBLE * 1.5 THEN 'too_easy'
        WHEN pool_rank * 1.5 < score_rank THEN 'too_hard' END AS finding
FROM ranked_pool LEFT JOIN programme_ranks USING (area_id, track, school_name, major_name)
QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY exam_year DESC) = 1 AND finding IS NOT NULL
