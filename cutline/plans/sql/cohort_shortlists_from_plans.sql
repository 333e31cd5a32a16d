-- uses: distinct_requests, enriched_plans
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY major_name, score_rank, plan_id, cutoff_score)::INT AS list_pos,
    plan_id, school_name, major_name, city, school_level, cutoff_score, score_rank
FROM distinct_requests JOIN enriched_plans USING (area_id, track)
WHERE exam_year = year(make_timestamp(epoch_us(submitted_at)))
    AND score_rank BETWEEN rank_lo AND rank_hi
