-- uses: request_matches
SELECT school_code, count(DISTINCT student_id) AS n_students
FROM request_matches WHERE school_code IS NOT NULL GROUP BY ALL
