WITH offers AS (
    SELECT school_code, major_name, count(*) OVER (PARTITION BY school_code) AS size
    FROM admission_plans WHERE school_code IS NOT NULL AND major_name IS NOT NULL
    GROUP BY school_code, major_name QUALIFY size >= 10
)
SELECT a.school_code AS school_a, b.school_code AS school_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM offers AS a JOIN offers AS b ON a.major_name = b.major_name AND a.school_code < b.school_code
GROUP BY a.school_code, b.school_code, a.size, b.size HAVING similarity >= 0.6
