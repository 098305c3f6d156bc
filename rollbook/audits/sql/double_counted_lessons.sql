-- Students with a lesson that is counted more than once.
WITH numbers AS (
    SELECT city_id, stu_id, cla_id, cuc_no, count(*) AS copies
    FROM (${attended_lessons}) WHERE stu_id IS NOT NULL GROUP BY ALL
)
SELECT city_id, stu_id, sum(copies)::BIGINT AS counted_lessons, count(*) AS distinct_lessons,
    count(DISTINCT cla_id) FILTER (copies > 1) AS affected_classes,
    (2.6 * sum(copies - 1)::BIGINT)::DOUBLE AS excess_hours
FROM numbers
GROUP BY city_id, stu_id HAVING max(copies) > 1
