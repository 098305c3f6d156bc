-- Lessons, students and classes by any mix of branch, month and mode.
SELECT city_id, left(class_time, 7) AS lesson_month, class_type, count(*) AS lessons,
    count(DISTINCT (city_id, stu_id)) AS students, count(DISTINCT (city_id, cla_id)) AS classes
FROM (${dated_lessons})
GROUP BY CUBE (city_id, lesson_month, class_type) HAVING count(*) > 0
