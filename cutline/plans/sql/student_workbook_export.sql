-- uses: latest_requests, request_matches
SELECT r.student_id, request_id,
    r.student_id || '/志愿' || year(make_timestamp(epoch_us(r.submitted_at))) || '-' || r.subject_group
        || '-' || regexp_replace(left(coalesce(r.student_name, ''), 40), '[/\\\x00-\x1f]', '_', 'g')
        || '.xlsx' AS file_name,
    count(pool_id) AS n_rows, arg_min(pool_id, list_pos) AS first_pool_id,
    arg_max(pool_id, list_pos) AS last_pool_id
FROM latest_requests AS r LEFT JOIN request_matches USING (request_id)
WHERE r.track IS NOT NULL GROUP BY ALL
