-- Whether each student is reported and, if not, why.
WITH students AS (SELECT DISTINCT city_id, stu_id FROM dw_student),
    active AS (SELECT DISTINCT city_id, stu_id FROM (${student_seniority})),
    booked AS (SELECT DISTINCT city_id, stu_id FROM (${student_scope})),
    eligible AS (SELECT DISTINCT city_id, stu_id FROM (${enrolment_spans})),
    attended AS (SELECT DISTINCT city_id, stu_id FROM (${student_lessons}))
SELECT city_id, stu_id,
    CASE
        WHEN active.stu_id IS NULL THEN 'inactive'
        WHEN booked.stu_id IS NULL THEN 'no_enrolment'
        WHEN eligible.stu_id IS NULL THEN 'no_eligible_class'
        WHEN attended.stu_id IS NULL THEN 'no_lesson'
        ELSE 'reported'
    END AS status
FROM students
LEFT JOIN active USING (city_id, stu_id)
LEFT JOIN booked USING (city_id, stu_id)
LEFT JOIN eligible USING (city_id, stu_id)
LEFT JOIN attended USING (city_id, stu_id)
