-- The student rows that match the default pattern.
SELECT * FROM (${student_names}) WHERE stu_name LIKE '%澜%'
