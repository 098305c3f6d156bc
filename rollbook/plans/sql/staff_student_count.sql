-- The bookings in each teacher's and tutor's classes.
SELECT city_id, tea_id, count(*) AS tea_stu_nums
FROM (${staff_classes}) JOIN (${bookings}) USING (city_id, cla_id)
GROUP BY ALL
