-- uses: track_lines
SELECT area_id, exam_year, track, score, sum(candidates)::BIGINT AS candidates,
    sum(sum(candidates)) OVER (
        PARTITION BY area_id, exam_year, track ORDER BY score DESC)::BIGINT AS score_rank
FROM track_lines GROUP BY area_id, exam_year, track, score
