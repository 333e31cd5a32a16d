-- uses: ranked_pool
SELECT pool_id, area_id,
    row_number() OVER (
        PARTITION BY area_id ORDER BY major_name NULLS LAST, pool_rank, pool_id)::INT AS list_pos,
    school_code, school_name, major_code, major_name, seats, tuition, pool_rank
FROM ranked_pool WHERE track = 'physics' AND pool_rank BETWEEN 49000 AND 51000
