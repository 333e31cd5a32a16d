-- uses: ranked_pool
SELECT * EXCLUDE (last_year_rank) FROM ranked_pool WHERE track = 'physics'
