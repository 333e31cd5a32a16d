SELECT plan_id, school_name, tuition, median(tuition) OVER (PARTITION BY school_name) AS median_tuition,
    CASE WHEN tuition > 5 * median_tuition THEN 'high'
        WHEN tuition < median_tuition / 5 THEN 'low' END AS direction
FROM admission_plans WHERE school_name IS NOT NULL QUALIFY direction IS NOT NULL
