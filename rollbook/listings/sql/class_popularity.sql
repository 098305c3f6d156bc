-- Each booked class's place in its branch.
SELECT city_id, cla_id, count(*) AS bookings,
    (row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, cla_id))::INT AS place
FROM (${bookings_to_date}) WHERE cla_id IS NOT NULL
GROUP BY city_id, cla_id
