-- One nested record per student.
WITH seats AS (
    SELECT city_id, stu_id, cla_id, min(class_time) AS first_time, max(class_time) AS last_time,
        count(*) AS lessons
    FROM (${student_lessons}) WHERE stu_id IS NOT NULL
    GROUP BY ALL
)
SELECT city_id, stu_id, sum(lessons)::BIGINT AS lessons,
    list(
        struct_pack(cla_id, first_time, last_time, lessons) ORDER BY first_time NULLS FIRST, cla_id
    ) AS classes
FROM seats
GROUP BY ALL
