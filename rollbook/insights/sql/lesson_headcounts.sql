-- The students expected at every held lesson.
WITH held AS (
    SELECT DISTINCT city_id, cla_id, cuc_no
    FROM (${held_lessons}) SEMI JOIN (${eligible_classes}) USING (city_id, cla_id)
    WHERE cuc_no IS NOT NULL
), counted AS (
    SELECT city_id, cla_id, cuc_no, count(DISTINCT stu_id) AS students
    FROM held LEFT JOIN (${attended_lessons}) USING (city_id, cla_id, cuc_no)
    GROUP BY ALL
)
SELECT *,
    students - lag(students) OVER (PARTITION BY city_id, cla_id ORDER BY cuc_no) AS student_change
FROM counted
