-- The different people each teacher and tutor has taught.
WITH taught AS (
    SELECT city_id, tea_id, stu_id, count(DISTINCT cla_id) AS classes
    FROM (${staff_classes}) JOIN (${bookings}) USING (city_id, cla_id)
    WHERE stu_id IS NOT NULL GROUP BY ALL
)
SELECT city_id, tea_id, sum(classes)::BIGINT AS seats, count(*) AS students,
    count(*) FILTER (classes > 1) AS returning_students
FROM taught GROUP BY ALL
