-- How much harder each major closes than the rest of its school, on a scale from 0 to 1.
-- uses: ranked_pool
SELECT major_name, 1 / (1 + exp(-sum(premium) / (count(*) + 5) / 0.25)) AS prospects
FROM (
    SELECT major_name,
        avg(ln(pool_rank)) OVER (PARTITION BY area_id, track, school_code) - ln(pool_rank) AS premium
    FROM ranked_pool WHERE pool_rank >= 1 AND school_code IS NOT NULL AND major_name IS NOT NULL
)
GROUP BY major_name
