-- uses: enriched_plans
SELECT area_id, exam_year, track, sum(n)::BIGINT AS n_rows, count(*) AS n_plans,
    count(*) FILTER (schools = 0) AS n_no_school,
    count(*) FILTER (cutoffs = 0) AS n_no_cutoff,
    count(*) FILTER (cutoffs > 0 AND ranks = 0) AS n_no_rank,
    coalesce(sum(seats) FILTER (ranks = 0), 0)::BIGINT AS seats_unranked
FROM (
    SELECT area_id, exam_year, track, plan_id, seats, count(*) AS n, count(school_level) AS schools,
        count(cutoff_score) AS cutoffs, count(score_rank) AS ranks
    FROM enriched_plans GROUP BY ALL
) GROUP BY ALL
