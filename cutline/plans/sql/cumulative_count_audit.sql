-- uses: track_lines
SELECT line_id, track, area_id, exam_year, score, published_cum,
    candidates + lag(published_cum) OVER (
        PARTITION BY area_id, exam_year, track ORDER BY line_id) AS expected_cum
FROM track_lines WHERE published_cum <> 0 QUALIFY published_cum <> expected_cum
