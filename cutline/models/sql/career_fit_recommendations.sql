-- uses: latest_requests, request_matches, market_prospects, valid_surveys
WITH topics AS (
    SELECT student_id, unnest(interests) AS topic FROM student_profiles
), terms AS (
    SELECT DISTINCT topic, substr(clean, start, 2) AS term FROM (
        SELECT topic, clean, unnest(range(1, greatest(length(clean), 2))) AS start FROM (
            SELECT topic,
                trim(regexp_replace(topic, '[(\[（【][^)\]）】\n]*[)\]）】]', '', 'g'), ' ') AS clean
            FROM (SELECT topic FROM topics UNION SELECT major_name FROM programme_pool))
        WHERE clean != '')
), leanings AS (
    SELECT student_id, subject, if(mark BETWEEN 1 AND 5, mark - 3, 0) AS leaning FROM (
        SELECT student_id, unnest(range(5)) AS subject, unnest([strengths.maths, strengths.science,
            strengths.language, strengths.arts, strengths.social]) AS mark
        FROM student_profiles)
    QUALIFY bool_or(mark BETWEEN 1 AND 5) OVER (PARTITION BY student_id)
), stated AS (
    SELECT DISTINCT student_id, term FROM topics JOIN terms USING (topic)
), filed AS (
    SELECT DISTINCT student_id, major_name, true AS is_filed
    FROM filed_choices JOIN programme_pool USING (pool_id)
), liked AS (
    FROM stated UNION SELECT student_id, term FROM filed JOIN terms ON topic = major_name
), weights AS (
    SELECT topic AS major_name, term, rarity / sum(rarity) OVER (PARTITION BY topic) AS weight FROM (
        SELECT *, 1 / count(*) OVER (PARTITION BY term) AS rarity FROM terms
        WHERE topic IN (SELECT major_name FROM ranked_pool WHERE pool_rank IS NOT NULL))
), typical AS (
    SELECT major_name, subject, sum(weight * mean) AS typical FROM weights JOIN (
        SELECT term, subject, avg(leaning) AS mean FROM stated JOIN leanings USING (student_id)
        GROUP BY ALL) USING (term)
    GROUP BY ALL
), shortlisted AS (
    SELECT student_id, area_id, track, major_name, count(*) AS n_programmes,
        CASE WHEN max(pool_rank) > 0 AND student_rank > 0
            THEN 1 / (1 + pow(student_rank / max(pool_rank), 10)) END AS chance
    FROM request_matches SEMI JOIN latest_requests USING (request_id) WHERE major_name IS NOT NULL
    GROUP BY student_id, area_id, track, student_rank, major_name
), scored AS (
    SELECT student_id, major_name, n_programmes,
        CASE WHEN student_id IN (SELECT student_id FROM liked) THEN (
            SELECT coalesce(sum(weight), 0) FROM liked l JOIN weights w USING (term)
            WHERE l.student_id = s.student_id AND w.major_name = s.major_name) END AS interest,
        aptitude, chance, coalesce((
            SELECT (sum(employed) + 10) / (sum(graduates) + 20) FROM valid_surveys v
            WHERE v.major_name = s.major_name), prospects) AS prospects,
        (SELECT count(*) / (count(*) + 5) FROM filed_choices JOIN programme_pool p USING (pool_id)
            WHERE p.area_id = s.area_id AND p.track = s.track AND p.major_name = s.major_name) AS peers
    FROM shortlisted s LEFT JOIN market_prospects USING (major_name) LEFT JOIN (
        SELECT student_id, major_name, 1 / (1 + exp(-coalesce(sum(leaning * typical), 0))) AS aptitude
        FROM shortlisted JOIN leanings USING (student_id) LEFT JOIN typical USING (major_name, subject)
        GROUP BY ALL) USING (student_id, major_name)
)
SELECT student_id, row_number() OVER (
    PARTITION BY student_id ORDER BY -round(fit * 1e9), major_name)::INT AS list_pos,
    * EXCLUDE (student_id, is_filed), is_filed IS NOT NULL AS is_filed
FROM (
    SELECT *, coalesce(interest, 0) * 0.35 + coalesce(aptitude, 0.5) * 0.15
        + coalesce(chance, 0.5) * 0.15 + coalesce(prospects, 0.5) * 0.2 + peers * 0.15 AS fit
    FROM scored) LEFT JOIN filed USING (student_id, major_name)
QUALIFY list_pos <= 5
