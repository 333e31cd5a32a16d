-- uses: eligible_plans, programme_ranks
SELECT plan_id, area_id, exam_year, track, school_code, school_name, major_code, major_name,
    seats, tuition, score_rank AS last_year_rank
FROM eligible_plans AS p
LEFT JOIN (SELECT * REPLACE (TRY_CAST(exam_year::BIGINT + 1 AS INT) AS exam_year) FROM programme_ranks)
    USING (area_id, exam_year, track, school_name, major_name)
WHERE exam_year = (SELECT max(exam_year) FROM admission_plans AS a WHERE a.area_id = p.area_id)
