-- Class memberships on the report day.
SELECT DISTINCT stu_id, city_id, city_name, cla_id FROM (${bookings_to_date})
