-- uses: track_plans
SELECT CASE grouping(province, school_level)
        WHEN 0 THEN 'level' WHEN 1 THEN 'province' ELSE 'track' END AS detail,
    exam_year, track, province, school_level, count(*) AS n_plans,
    count(DISTINCT school_code) AS n_schools, sum(coalesce(seats, 0))::BIGINT AS total_seats
FROM track_plans GROUP BY exam_year, track, ROLLUP (province, school_level)
