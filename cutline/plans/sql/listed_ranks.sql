-- One row per listed score, with the smallest rank published for it.
SELECT area_id, exam_year, track, score, min(score_rank) AS score_rank
FROM score_ranks WHERE score IS NOT NULL AND score_rank IS NOT NULL GROUP BY ALL
