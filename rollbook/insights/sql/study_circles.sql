-- Groups of students connected by three or more shared classrooms.
WITH RECURSIVE links AS (
    SELECT * FROM (${shared_classrooms}) WHERE shared >= 3
), reached (city_id, stu_id, origin) AS (
    SELECT city_id, stu_id, stu_id FROM links GROUP BY ALL HAVING stu_id < min(other_id)
    UNION
    SELECT city_id, other_id, origin FROM reached JOIN links USING (city_id, stu_id)
    WHERE origin < other_id
), circles AS (
    SELECT city_id, stu_id, min(origin) AS circle_id FROM reached GROUP BY ALL
), degrees AS (
    SELECT city_id, stu_id, count(*) AS degree FROM links GROUP BY ALL
)
SELECT circles.*, count(*) OVER (PARTITION BY city_id, circle_id) AS circle_size, degree AS links
FROM circles JOIN degrees USING (city_id, stu_id)
