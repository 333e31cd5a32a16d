-- The valid score sheet lines, once per track.
-- uses: clean_score_sheets
SELECT line_id, area_id, exam_year, score,
    unnest(['physics', 'history']) AS track,
    unnest([physics_count, history_count]) AS candidates,
    unnest([physics_cum, history_cum]) AS published_cum
FROM clean_score_sheets WHERE is_valid
