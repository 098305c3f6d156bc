-- The ten active students with most lessons per branch and subject.
WITH studied AS (
    SELECT city_id, subj_id, stu_id, count(*) AS lessons
    FROM (${student_lessons}) SEMI JOIN (${active_students}) USING (city_id, stu_id)
    WHERE subj_id IS NOT NULL GROUP BY ALL
)
SELECT city_id, subj_id,
    (row_number() OVER (PARTITION BY city_id, subj_id ORDER BY lessons DESC, stu_id))::INT AS place,
    stu_id, lessons
FROM studied
QUALIFY place <= 10
