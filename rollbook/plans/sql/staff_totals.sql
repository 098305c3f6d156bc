-- Lessons, handouts and hours per teacher and tutor.
SELECT city_id, tea_id, lessons AS tea_cuc_amounts, 23 * lessons AS tea_handout_numbers,
    (2.6 * lessons)::DOUBLE AS tea_class_hourse
FROM (SELECT city_id, tea_id, count(*) AS lessons FROM (${staff_lessons}) GROUP BY ALL)
