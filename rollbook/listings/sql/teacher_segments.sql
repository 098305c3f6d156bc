-- Each teacher's mode segment.
SELECT city_id, tea_id, segment FROM (${teacher_modes}) JOIN (${segments}) USING (mode_mask)
