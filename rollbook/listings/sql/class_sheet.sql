-- Eligible classes with their totals, bookings and staff names.
WITH booked AS (SELECT city_id, cla_id, count(*) AS total FROM (${bookings_to_date}) GROUP BY ALL)
SELECT city_id, cla_id, subj_name, lessons, hours, coalesce(total, 0) AS bookings,
    regexp_replace(tea_name, '[0-9,()（）]', '', 'g') AS tea_name,
    regexp_replace(tutor_real_name, '[0-9,()（）]', '', 'g') AS tutor_name
FROM (${started_classes})
JOIN (${class_totals}) USING (city_id, cla_id)
LEFT JOIN booked USING (city_id, cla_id)
LEFT JOIN dw_teacher USING (city_id, tea_id)
LEFT JOIN dw_tutor USING (city_id, tutor_id)
