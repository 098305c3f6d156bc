-- Each teacher's and tutor's calendar years, with a running total.
WITH yearly AS (
    SELECT city_id, tea_id, try_cast(left(class_time, 4) AS INT) AS teaching_year,
        count(*) AS lessons, (2.6 * count(*))::DOUBLE AS hours, count(DISTINCT cla_id) AS classes,
        count(DISTINCT venue_id) AS venues
    FROM (${staff_lessons})
    WHERE regexp_full_match(left(class_time, 10), '\d{4}-\d\d-\d\d')
        AND try_cast(left(class_time, 10) AS DATE) >= DATE '0001-01-01'
    GROUP BY ALL
)
SELECT *, (sum(lessons) OVER so_far)::BIGINT AS running_lessons
FROM yearly
WINDOW so_far AS (PARTITION BY city_id, tea_id ORDER BY teaching_year)
