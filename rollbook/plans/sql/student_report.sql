-- The student retrospective.
WITH online AS (
    SELECT city_id, stu_id, stu_first_class_time AS stu_first_online_class_time
    FROM (${student_first_online})
), teachers AS (
    SELECT city_id, tea_id AS stu_first_class_teacher_id,
        regexp_replace(tea_real_name, '[0-9,()（）]', '', 'g') AS stu_first_class_teacher_name
    FROM dw_teacher
)
SELECT city_id || stu_id AS id, stu_id, stu_name, stu_register_time, city_id, city_name,
    stu_city_rank, stu_first_class_time, class_type, stu_first_class_venue_id,
    stu_first_class_venue_name, stu_first_class_teacher_id, stu_first_class_teacher_name,
    stu_first_class_subject_id, stu_first_class_subject_name, stu_study_years,
    stu_curriculum_amounts, stu_handout_numbers, stu_first_online_class_time,
    stu_study_time_amounts, stu_strive_ratio
FROM (${student_seniority})
JOIN (${student_first_lesson}) USING (city_id, stu_id)
JOIN (${student_totals}) USING (city_id, stu_id)
JOIN (${student_effort}) USING (city_id, stu_id)
JOIN (${student_mode_segment}) USING (city_id, stu_id)
LEFT JOIN online USING (city_id, stu_id)
LEFT JOIN teachers USING (city_id, stu_first_class_teacher_id)
