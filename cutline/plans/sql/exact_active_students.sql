SELECT area_id, make_timestamp(epoch_us(submitted_at))::DATE AS request_day,
    count(DISTINCT student_id) AS n_students
FROM student_requests GROUP BY CUBE (area_id, request_day) HAVING n_students > 0
