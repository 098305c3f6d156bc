-- Bookings of eligible classes with subject and level.
SELECT kind, city_id, stu_id, cla_id, subj_id, subj_name, lvl_id, lvl_name
FROM (${bookings_to_date}) JOIN (${started_classes}) USING (city_id, cla_id)
