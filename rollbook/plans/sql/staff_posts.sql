-- Each seniority row with each class in which the person has that role.
SELECT staff.*, cla_id, venue_id, venue_name, lvl_id, lvl_name
FROM (${staff_seniority}) AS staff
JOIN (${eligible_classes}) AS class ON class.city_id = staff.city_id
    AND staff.tea_id = if(role = 'teacher', class.tea_id, class.tutor_id)
