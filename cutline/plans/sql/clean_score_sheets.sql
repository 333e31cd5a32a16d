WITH trimmed AS (
    SELECT line_id, area_id, exam_year,
        regexp_replace(COLUMNS('label|count|cum'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM score_sheets
), texts AS (
    SELECT line_id, area_id, exam_year, split_part(score_label, '及以上', 1) AS score,
        coalesce(contains(score_label, '及以上'), false) AS open_ended,
        coalesce(nullif(COLUMNS('count|cum'), ''), '0')
    FROM trimmed
), typed AS (
    SELECT line_id, area_id, exam_year, TRY_CAST(regexp_extract(score, '^[0-9]{1,9}$') AS INT) AS score,
        open_ended, TRY_CAST(regexp_extract(COLUMNS('count|cum'), '^[0-9]{1,9}$') AS BIGINT)
    FROM texts
)
SELECT *, physics_count + physics_cum + history_count + history_cum + score IS NOT NULL AS is_valid
FROM typed
