-- Each active student row with the size of its branch.
SELECT city_id, stu_id, create_time, count(*) OVER (PARTITION BY city_id) AS city_stu_num
FROM (${active_students})
