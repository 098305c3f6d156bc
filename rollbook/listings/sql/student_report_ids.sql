-- The id under which each student is published.
SELECT city_id, stu_id, city_id || stu_id AS id FROM dw_student
