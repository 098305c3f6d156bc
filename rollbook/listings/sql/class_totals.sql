-- Held lessons, handouts and hours per class.
SELECT city_id, cla_id, count(*) AS lessons, 23 * count(*) AS handouts,
    (2.6 * count(*))::DOUBLE AS hours
FROM (${held_lessons}) WHERE cla_id IS NOT NULL GROUP BY ALL
