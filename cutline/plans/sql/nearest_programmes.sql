-- uses: latest_requests, ranked_pool
SELECT student_id,
    row_number() OVER (
        PARTITION BY student_id ORDER BY abs(pool_rank - student_rank), pool_rank, pool_id
    )::INT AS list_pos,
    pool_id, pool_rank - student_rank AS rank_gap
FROM latest_requests JOIN ranked_pool USING (area_id, track)
WHERE rank_gap IS NOT NULL QUALIFY list_pos <= 10
