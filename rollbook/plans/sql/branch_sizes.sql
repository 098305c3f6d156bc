-- Active student rows per branch.
SELECT city_id, count(*) AS city_stu_num FROM (${active_students}) GROUP BY ALL
