-- The report rows of the routine spot check.
SELECT * FROM (${student_report}) WHERE contains(stu_name, '澜')
