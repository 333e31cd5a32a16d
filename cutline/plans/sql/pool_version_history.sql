SELECT pool_id, (count(*) FILTER (NOT withdrawn) OVER entries)::INT AS version_no, update_id,
    changed_at AS valid_from, lead(changed_at) OVER entries AS valid_to, area_id, track,
    school_code, school_name, major_code, major_name, seats, tuition, last_year_rank
FROM (
    SELECT *, false AS withdrawn FROM programme_pool
    UNION ALL BY NAME SELECT DISTINCT * FROM pool_updates
)
WINDOW entries AS (PARTITION BY pool_id ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY NOT withdrawn
