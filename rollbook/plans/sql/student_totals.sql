-- Lessons, handouts and hours per student.
SELECT city_id, stu_id, lessons AS stu_curriculum_amounts, 11 * lessons AS stu_handout_numbers,
    (2.6 * lessons)::DOUBLE AS stu_study_time_amounts
FROM (SELECT city_id, stu_id, count(*) AS lessons FROM (${student_lessons}) GROUP BY ALL)
