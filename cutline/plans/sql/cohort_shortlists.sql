-- uses: request_matches
SELECT request_id, pool_id, student_id, list_pos, school_code, school_name, major_code, major_name,
    pool_rank
FROM request_matches
