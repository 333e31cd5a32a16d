-- uses: latest_requests, ranked_pool, updated_pool
WITH matches AS (
    SELECT student_id, pool_id, min(change_type) AS change_type
    FROM latest_requests JOIN (
        SELECT pool_id, area_id, track, pool_rank, 'removed' AS change_type FROM ranked_pool
        UNION ALL SELECT pool_id, area_id, track, pool_rank, 'added' FROM updated_pool
    ) USING (area_id, track)
    WHERE pool_rank BETWEEN rank_lo AND rank_hi GROUP BY ALL HAVING count(*) = 1
)
SELECT matches.*, old.pool_rank AS rank_before, new.pool_rank AS rank_after
FROM matches LEFT JOIN ranked_pool AS old USING (pool_id) LEFT JOIN updated_pool AS new USING (pool_id)
