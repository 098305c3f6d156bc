-- The earliest held lesson of each class.
SELECT DISTINCT ON (city_id, cla_id) city_id, cla_id, class_time, cuc_no, cuc_id, tea_id
FROM (${held_lessons}) WHERE cla_id IS NOT NULL
ORDER BY ALL NULLS FIRST
