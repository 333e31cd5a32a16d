-- uses: updated_pool
SELECT area_id, track, major_name, count(*) AS n_programmes, avg(pool_rank) AS mean_rank
FROM updated_pool WHERE major_name IS NOT NULL AND pool_rank IS NOT NULL GROUP BY ALL
