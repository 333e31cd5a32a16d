-- uses: rank_table
SELECT area_id, exam_year, track, top_percent, max(score) AS score,
    arg_max(score_rank, score) AS n_at_or_above, n_candidates
FROM (
    SELECT *, max(score_rank) OVER (PARTITION BY area_id, exam_year, track) AS n_candidates,
        unnest([1, 5, 10, 25, 50]) AS top_percent
    FROM rank_table
) WHERE n_candidates > 0 AND 100 * score_rank >= top_percent * n_candidates
GROUP BY ALL
