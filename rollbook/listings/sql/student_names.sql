-- Each student's name as entered and as shown.
SELECT city_id, stu_id, stu_real_name,
    regexp_replace(stu_real_name, '[0-9,()（）]', '', 'g') AS stu_name
FROM dw_student
