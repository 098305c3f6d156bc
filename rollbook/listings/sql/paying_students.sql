-- Each student who ever paid for a class.
SELECT DISTINCT city_id, stu_id FROM (${bookings}) WHERE stu_id IS NOT NULL
