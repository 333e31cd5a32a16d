-- uses: eligible_plans, school_dimension
SELECT plan_id, track, area_id, exam_year, school_code, plans.school_name, major_code, major_name,
    note, second_subject, seats, tuition || '（' || duration_years || '年）' AS tuition_label,
    province, city, school_level
FROM eligible_plans AS plans
LEFT JOIN school_dimension AS schools
    ON schools.school_name = regexp_replace(plans.school_name, '[(\[（【][^)\]）】\n]*[)\]）】]', '', 'g')
