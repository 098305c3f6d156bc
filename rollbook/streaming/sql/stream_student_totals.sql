-- Students' totals and first lesson time once the streams are exhausted.
SELECT city_id, stu_id, count(*) AS stu_curriculum_amounts, 11 * count(*) AS stu_handout_numbers,
    (2.6 * count(*))::DOUBLE AS stu_study_time_amounts,
    if(count(class_time) = count(*), min(class_time), NULL) AS stu_first_class_time
FROM (${student_lessons})
GROUP BY city_id, stu_id
