-- uses: ranked_pool
SELECT student_id, count(*) AS n_choices, count(*) FILTER (area_id IS NULL) AS n_unknown,
    count(*) FILTER (list_contains(earlier_ids, pool_id)) AS n_repeats,
    count(*) FILTER (pool_rank < easiest) AS n_out_of_order,
    min(choice_no) FILTER (pool_rank >= student_rank) AS first_safe_no
FROM (
    SELECT *, list(pool_id) OVER earlier AS earlier_ids, max(pool_rank) OVER earlier AS easiest
    FROM filed_choices LEFT JOIN ranked_pool USING (pool_id)
    WINDOW earlier AS (PARTITION BY student_id ORDER BY choice_no, choice_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) GROUP BY student_id
