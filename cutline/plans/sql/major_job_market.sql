-- uses: valid_surveys
WITH classes AS (
    SELECT major_name, class_year, sum(graduates) AS n, sum(employed) / sum(graduates) AS rate,
        sum(employed::HUGEINT * monthly_pay) FILTER (employed > 0 AND monthly_pay > 0)
            / sum(employed) FILTER (employed > 0 AND monthly_pay > 0) AS mean_pay
    FROM valid_surveys GROUP BY ALL
), hires AS (
    SELECT major_name, class_year, entry.industry, sum(entry.hires) AS hires
    FROM (SELECT *, unnest(industries) AS entry FROM valid_surveys)
    WHERE entry.industry IS NOT NULL AND entry.hires > 0 GROUP BY ALL
)
SELECT c.major_name, c.class_year, c.n::BIGINT AS n_graduates, c.rate AS employment_rate,
    c.mean_pay, c.rate - p.rate AS rate_change,
    first(h.industry ORDER BY h.hires DESC, h.industry) AS top_industry,
    first(h.industry ORDER BY h.hires * p.n - coalesce(g.hires, 0) * c.n DESC, h.industry)
        FILTER (h.hires * p.n > coalesce(g.hires, 0) * c.n) AS rising_industry
FROM classes c
LEFT JOIN classes p ON p.major_name = c.major_name AND p.class_year = c.class_year::BIGINT - 1
LEFT JOIN hires h ON h.major_name = c.major_name AND h.class_year = c.class_year
LEFT JOIN hires g
    ON g.major_name = p.major_name AND g.class_year = p.class_year AND g.industry = h.industry
GROUP BY 1, 2, 3, 4, 5, 6
