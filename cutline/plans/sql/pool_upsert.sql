-- uses: updated_pool
SELECT pool_id, area_id, track, school_code, school_name, major_code, major_name, seats, tuition,
    last_year_rank, origin, update_id
FROM updated_pool
