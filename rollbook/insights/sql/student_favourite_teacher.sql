-- The teacher who gave most of each student's lessons.
WITH taught AS (
    SELECT city_id, stu_id, tea_id, count(*) AS lessons
    FROM (${student_lessons}) WHERE stu_id IS NOT NULL AND tea_id IS NOT NULL GROUP BY ALL
), teachers AS (
    SELECT city_id, tea_id, min(regexp_replace(tea_real_name, '[0-9,()（）]', '', 'g')) AS tea_name
    FROM dw_teacher GROUP BY ALL
)
SELECT city_id, stu_id, tea_id, tea_name, lessons,
    lessons / sum(lessons) OVER (PARTITION BY city_id, stu_id) AS share
FROM taught LEFT JOIN teachers USING (city_id, tea_id)
QUALIFY row_number() OVER (PARTITION BY city_id, stu_id ORDER BY lessons DESC, tea_id) = 1
