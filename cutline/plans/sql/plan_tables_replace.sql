-- uses: eligible_plans
SELECT track || '_plan' AS table_name, plan_id, area_id, exam_year, school_code, school_name,
    major_code, major_name, note, seats
FROM eligible_plans WHERE exam_year = (SELECT max(exam_year) FROM admission_plans)
