-- Loading changes nothing.
SELECT city_id, city_name, stu_id, stu_real_name, create_time, is_del FROM dw_student
