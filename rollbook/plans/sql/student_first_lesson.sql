-- Each student's earliest lesson.
SELECT DISTINCT ON (city_id, stu_id) city_id, stu_id, class_time AS stu_first_class_time,
    venue_id AS stu_first_class_venue_id, venue_name AS stu_first_class_venue_name,
    tea_id AS stu_first_class_teacher_id, subj_id AS stu_first_class_subject_id,
    subj_name AS stu_first_class_subject_name
FROM (${student_lessons})
ORDER BY class_time NULLS FIRST, cla_id, tea_id NULLS FIRST, venue_id NULLS FIRST,
    venue_name NULLS FIRST, subj_id NULLS FIRST, subj_name NULLS FIRST
