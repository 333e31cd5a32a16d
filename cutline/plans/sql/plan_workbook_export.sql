SELECT plan_id, area_id, exam_year, (place // 1000 + 1)::INT AS book_no, (place % 1000 + 2)::INT AS row_no,
    nullif(nullif(nullif(nullif(COLUMNS([
        'school_code', 'school_name', 'major_code', 'major_name', 'note', 'second_subject',
        'plan_type', 'batch', 'category']), ''), 'NA'), 'N/A'), 'NULL'),
    seats, tuition, duration_years
FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, exam_year ORDER BY plan_id) - 1 AS place
    FROM admission_plans
)
