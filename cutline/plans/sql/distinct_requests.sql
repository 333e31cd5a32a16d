-- Each request once, with its track.
SELECT *, count(*) AS n_copies, CASE
    WHEN subject_group IN ('理', '理科') THEN 'physics'
    WHEN subject_group IN ('文', '文科') THEN 'history' END AS track
FROM student_requests GROUP BY ALL
