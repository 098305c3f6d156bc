-- Each teacher's and tutor's earliest lesson.
SELECT DISTINCT ON (city_id, tea_id) city_id, tea_id, class_time AS tea_first_class_time,
    venue_id AS tea_first_class_venue_id, venue_name AS tea_first_class_venue_name,
    lvl_id AS tea_first_class_cuc_id, lvl_name AS tea_first_class_cuc_name,
    (year(DATE '${as_of}') - try_cast(regexp_extract(class_time, '^\d{4}') AS INT))::INT
        AS tea_teach_years
FROM (${staff_lessons})
ORDER BY class_time NULLS FIRST, cla_id, cuc_no NULLS FIRST, venue_id NULLS FIRST,
    venue_name NULLS FIRST, lvl_id NULLS FIRST, lvl_name NULLS FIRST
