-- The classes that count for the reports.
SELECT city_id, cla_id, tea_id, tutor_id, venue_id, venue_name, lvl_id, lvl_name
FROM (${started_classes})
