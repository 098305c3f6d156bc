-- Every held lesson credited to a teacher or tutor.
SELECT city_id, cla_id, staff.tea_id, venue_id, venue_name, lvl_id, lvl_name, class_time, cuc_id,
    cuc_no
FROM (${staff_classes}) AS staff JOIN (${held_lessons}) USING (city_id, cla_id)
