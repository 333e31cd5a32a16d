-- uses: eligible_plans
WITH pairs (one, two) AS (
    VALUES ('化学', '生物'), ('化学', '地理'), ('化学', '思想政治'),
        ('生物', '地理'), ('生物', '思想政治'), ('地理', '思想政治')
), judged AS (
    SELECT *, string_split(second_subject, '或') AS options,
        second_subject IN ('不限', one, two, one || '和' || two, two || '和' || one)
        OR (len(options) = 2 AND options[1] <> options[2] AND list_has_any(options, [one, two])
            AND list_has_all(['化学', '生物', '地理', '思想政治'], options)) AS is_open
    FROM eligible_plans, pairs
)
SELECT area_id, exam_year, track, one || '+' || two AS subject_pair, count(*) FILTER (is_open) AS n_open,
    coalesce(sum(seats) FILTER (is_open), 0)::BIGINT AS open_seats,
    open_seats / nullif(sum(seats), 0) AS seat_share
FROM judged GROUP BY area_id, exam_year, track, subject_pair
