-- uses: distinct_requests
SELECT request_id,
    '[' || concat_ws(',', coalesce(student_rank::TEXT, 'null'), coalesce(rank_lo::TEXT, 'null'),
        coalesce(rank_hi::TEXT, 'null')) || ']' AS record_json,
    CASE WHEN rank_hi > rank_lo
        THEN (rank_hi::HUGEINT - student_rank) / (rank_hi::HUGEINT - rank_lo) END AS model_score
FROM distinct_requests
