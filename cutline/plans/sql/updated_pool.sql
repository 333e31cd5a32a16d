-- The pool after all updates.
-- uses: ranked_pool, ranked_updates
SELECT * FROM (
    SELECT *, CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN pool_id IN (SELECT pool_id FROM programme_pool) THEN 'updated'
        ELSE 'added' END AS origin
    FROM (SELECT * FROM ranked_pool UNION ALL BY NAME SELECT * FROM ranked_updates)
    QUALIFY row_number() OVER (
        PARTITION BY pool_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
) WHERE withdrawn IS NOT TRUE
