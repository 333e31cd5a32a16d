-- uses: request_matches
SELECT request_id, major_name, count(*) AS n_programmes, avg(pool_rank) AS mean_rank,
    row_number() OVER (PARTITION BY request_id ORDER BY mean_rank, major_name)::INT AS bar_pos
FROM request_matches WHERE major_name IS NOT NULL GROUP BY request_id, major_name
