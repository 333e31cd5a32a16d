-- uses: request_matches
SELECT request_id, pool_id, student_id, list_pos, pool_rank FROM request_matches
