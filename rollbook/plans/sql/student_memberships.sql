-- Class memberships of any time.
SELECT DISTINCT stu_id, city_id, city_name, cla_id FROM (${bookings})
