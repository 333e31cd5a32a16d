WITH RECURSIVE uses AS (
    SELECT DISTINCT school_code,
        nullif(regexp_replace(school_name, '[(\[（【][^)\]）】\n]*[)\]）】]', '', 'g'), '') AS name
    FROM admission_plans WHERE school_code IS NOT NULL
), reached AS (
    SELECT school_code AS origin, school_code FROM uses
    UNION
    SELECT origin, other.school_code
    FROM reached JOIN uses USING (school_code) JOIN uses AS other ON other.name = uses.name
)
SELECT origin AS school_code, min(uses.school_code) AS group_code,
    count(DISTINCT uses.school_code) AS n_codes, count(DISTINCT name) AS n_names
FROM reached JOIN uses USING (school_code) GROUP BY origin
