-- All report rows of each student, as one comparable list.
SELECT city_id, stu_id, max(stu_curriculum_amounts) AS lessons, list_sort(list(report)) AS entries
FROM (${student_report}) AS report
GROUP BY ALL
