-- Each student's 10th, 50th and every hundredth lesson.
SELECT city_id, stu_id, (row_number() OVER in_order)::INT AS lesson_no, class_time, cla_id, tea_id,
    subj_id
FROM (${student_lessons})
WHERE stu_id IS NOT NULL AND class_time IS NOT NULL
WINDOW in_order AS (
    PARTITION BY city_id, stu_id
    ORDER BY class_time, cla_id, tea_id NULLS FIRST, subj_id NULLS FIRST
)
QUALIFY lesson_no IN (10, 50) OR lesson_no % 100 = 0
