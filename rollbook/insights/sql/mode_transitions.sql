-- Moves between delivery modes from one class to the next.
WITH classes AS (
    SELECT city_id, stu_id, cla_id, min(lesson_day) AS begins, min(class_type) AS to_mode
    FROM (${dated_lessons}) GROUP BY ALL
), moved AS (
    SELECT city_id, year(begins)::INT AS move_year,
        lag(to_mode) OVER (PARTITION BY city_id, stu_id ORDER BY begins, cla_id) AS from_mode,
        to_mode
    FROM classes QUALIFY from_mode IS NOT NULL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY city_id, move_year, from_mode) AS share
FROM (SELECT *, count(*) AS moves FROM moved GROUP BY ALL)
