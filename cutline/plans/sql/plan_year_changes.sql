WITH yearly AS (
    SELECT area_id, exam_year, [school_name, major_name] AS names,
        sum(coalesce(seats, 0))::BIGINT AS seats
    FROM admission_plans GROUP BY ALL
), compared AS (
    SELECT area_id, exam_year, names, old.seats AS seats_before, new.seats AS seats_now
    FROM (SELECT * REPLACE (TRY_CAST(exam_year::BIGINT + 1 AS INT) AS exam_year) FROM yearly) AS old
    FULL JOIN yearly AS new USING (area_id, exam_year, names)
)
SELECT area_id, exam_year, names[1] AS school_name, names[2] AS major_name,
    CASE WHEN seats_before IS NULL THEN 'new' WHEN seats_now IS NULL THEN 'dropped'
        WHEN seats_now > seats_before THEN 'more_seats'
        WHEN seats_now < seats_before THEN 'fewer_seats' END AS change_type,
    seats_before, seats_now
FROM compared
WINDOW plan AS (PARTITION BY area_id, exam_year)
QUALIFY count(seats_before) OVER plan > 0 AND count(seats_now) OVER plan > 0
    AND change_type IS NOT NULL
