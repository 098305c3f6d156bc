-- Seats held and students enrolled on each day.
WITH seats AS (
    SELECT city_id, stu_id, cla_id, min(lesson_day) AS first_day, max(lesson_day) AS last_day
    FROM (${dated_lessons}) GROUP BY ALL
), seat_days AS (
    SELECT city_id, stu_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS held_on
    FROM seats
)
SELECT city_id, held_on::DATE AS on_day, count(*) AS seats, count(DISTINCT stu_id) AS students
FROM seat_days GROUP BY ALL
