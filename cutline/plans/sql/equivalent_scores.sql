-- uses: listed_ranks
SELECT new.*, max(old.score) AS equivalent_score, arg_max(old.score_rank, old.score) AS equivalent_rank
FROM listed_ranks AS new
LEFT JOIN listed_ranks AS old ON old.area_id = new.area_id AND old.track = new.track
    AND old.exam_year = new.exam_year::BIGINT - 1 AND old.score_rank >= new.score_rank
GROUP BY ALL
