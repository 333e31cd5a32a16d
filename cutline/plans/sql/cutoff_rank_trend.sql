-- uses: programme_ranks
SELECT area_id, track, school_name, major_name, len(ranks)::INT AS n_years,
    list_min(ranks) AS best_rank, list_max(ranks) AS worst_rank, last_year, ranks[-1] AS last_rank,
    ranks[-1] - ranks[-2] AS last_change,
    CASE WHEN ranks = list_reverse_sort(list_distinct(ranks)) THEN 'harder'
        WHEN ranks = list_sort(list_distinct(ranks)) THEN 'easier' ELSE 'mixed' END AS trend
FROM (
    SELECT area_id, track, school_name, major_name, list(score_rank ORDER BY exam_year) AS ranks,
        max(exam_year) AS last_year
    FROM programme_ranks GROUP BY ALL
) WHERE len(ranks) > 1
