-- Every request with every pool row in its band.
-- uses: distinct_requests, ranked_pool
SELECT *, row_number() OVER (
    PARTITION BY request_id ORDER BY major_name NULLS LAST, pool_rank, pool_id)::INT AS list_pos
FROM distinct_requests JOIN ranked_pool USING (area_id, track)
WHERE pool_rank BETWEEN rank_lo AND rank_hi
