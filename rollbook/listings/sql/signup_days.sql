-- Each student's sign-up day and year as text.
SELECT city_id, stu_id, left(create_time, 10) AS signup_day, left(create_time, 4) AS signup_year
FROM dw_student
