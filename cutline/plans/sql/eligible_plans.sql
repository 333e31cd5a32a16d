-- The regular undergraduate places, once per track that their category names.
SELECT admission_plans.*, track
FROM admission_plans
JOIN (VALUES ('physics', '物理'), ('history', '历史')) AS tracks (track, subject)
    ON contains(category, subject)
WHERE plan_type = '非定向' AND batch = '本科批'
