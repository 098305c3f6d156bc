-- How many in-person and dual-teacher classes each two students share.
WITH seats AS (
    SELECT DISTINCT city_id, cla_id, stu_id FROM (${student_lessons}) WHERE class_type IN ('2', '4')
)
SELECT city_id, own.stu_id, other.stu_id AS other_id, count(*) AS shared
FROM seats AS own JOIN seats AS other USING (city_id, cla_id)
WHERE own.stu_id <> other.stu_id
GROUP BY ALL
