-- The delivery modes each student ever booked, as a bitmask.
SELECT city_id, stu_id, mode_mask AS class_type FROM (${student_mode_segment})
