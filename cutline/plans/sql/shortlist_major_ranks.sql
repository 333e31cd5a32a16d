-- uses: student_shortlist
SELECT area_id, major_name, count(*) AS n_programmes, avg(pool_rank) AS mean_rank,
    row_number() OVER (PARTITION BY area_id ORDER BY mean_rank, major_name)::INT AS bar_pos
FROM student_shortlist WHERE major_name IS NOT NULL GROUP BY area_id, major_name
