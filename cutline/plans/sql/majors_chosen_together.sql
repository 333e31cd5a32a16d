WITH wishes AS (
    SELECT student_id, major_name, count(*) OVER (PARTITION BY major_name) AS n
    FROM filed_choices JOIN programme_pool USING (pool_id)
    WHERE major_name IS NOT NULL GROUP BY student_id, major_name
)
SELECT a.major_name AS major_a, b.major_name AS major_b, count(*) AS n_both,
    count(*) / a.n AS confidence,
    count(*) / a.n / (b.n / (SELECT count(DISTINCT student_id) FROM wishes)) AS lift
FROM wishes AS a JOIN wishes AS b ON a.student_id = b.student_id AND a.major_name <> b.major_name
GROUP BY a.major_name, b.major_name, a.n, b.n HAVING n_both >= 5
