-- The retrospective of teachers and tutors.
SELECT city_id || tea_id AS id, tea_id,
    regexp_replace(tea_name, '[0-9,()（）]', '', 'g') AS tea_name,
    city_id AS tea_city_id, city_name AS tea_city_name, tea_city_rank,
    first_lesson.* EXCLUDE (city_id, tea_id), tea_stu_nums AS tea_teach_student_amounts,
    totals.* EXCLUDE (city_id, tea_id), tea_strive_ratio
FROM (${staff_seniority})
JOIN (${staff_first_lesson}) AS first_lesson USING (city_id, tea_id)
JOIN (${staff_student_count}) USING (city_id, tea_id)
JOIN (${staff_totals}) AS totals USING (city_id, tea_id)
JOIN (${staff_effort}) USING (city_id, tea_id)
JOIN (${staff_rows}) USING (city_id, tea_id)
