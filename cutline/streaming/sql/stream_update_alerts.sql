-- uses: distinct_requests, ranked_updates
SELECT request_id, update_id, student_id, pool_id, pool_rank, changed_at
FROM distinct_requests JOIN ranked_updates USING (area_id, track)
WHERE NOT withdrawn AND pool_rank BETWEEN rank_lo AND rank_hi AND changed_at > submitted_at
    AND epoch_us(changed_at) - epoch_us(submitted_at) <= 86400e6
