-- Each student's latest request.
-- uses: distinct_requests
SELECT * FROM distinct_requests
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC, request_id DESC) = 1
