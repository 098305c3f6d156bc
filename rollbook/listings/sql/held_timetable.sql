-- The held lessons of eligible classes.
SELECT city_id, cla_id, venue_id, subj_id, cuc_id, cuc_no, class_time
FROM (${started_classes}) JOIN (${held_lessons}) USING (city_id, cla_id)
