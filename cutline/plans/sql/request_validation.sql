-- uses: distinct_requests
SELECT request_id, track,
    CASE WHEN track IS NULL THEN 'unknown_group'
        WHEN rank_lo IS NULL OR rank_hi IS NULL THEN 'missing_bound'
        WHEN rank_lo > rank_hi THEN 'inverted_band'
        WHEN NOT EXISTS (
            SELECT 1 FROM programme_pool AS p WHERE p.area_id = r.area_id AND p.track = r.track
        ) THEN 'no_pool' ELSE 'ok' END AS status,
    CASE WHEN rank_lo IS NOT NULL AND rank_hi IS NOT NULL
        THEN student_rank BETWEEN rank_lo AND rank_hi END AS rank_in_band,
    n_copies
FROM distinct_requests AS r
