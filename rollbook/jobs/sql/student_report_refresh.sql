-- What a week changes for each student.
SELECT city_id, stu_id,
    CASE
        WHEN earlier.entries IS NULL THEN 'inserted'
        WHEN earlier.entries IS DISTINCT FROM later.entries THEN 'updated'
        ELSE 'unchanged'
    END AS outcome,
    earlier.lessons AS old_lessons, later.lessons AS new_lessons, len(later.entries) AS report_rows
FROM (${student_report_rows@2018-01-08}) AS later
LEFT JOIN (${student_report_rows@2018-01-01}) AS earlier USING (city_id, stu_id)
