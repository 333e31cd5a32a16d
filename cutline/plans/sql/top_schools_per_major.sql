-- uses: ranked_pool
SELECT area_id, track, major_name,
    row_number() OVER (major ORDER BY min(pool_rank), school_name)::INT AS list_pos,
    school_name, min(pool_rank) AS best_rank, count(*) OVER major AS n_schools
FROM ranked_pool WHERE pool_rank IS NOT NULL AND school_name IS NOT NULL AND major_name IS NOT NULL
GROUP BY area_id, track, major_name, school_name
WINDOW major AS (PARTITION BY area_id, track, major_name) QUALIFY list_pos <= 3
