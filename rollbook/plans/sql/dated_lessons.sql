-- The attended lessons that have a student and a real day.
SELECT *, try_cast(left(class_time, 10) AS DATE) AS lesson_day
FROM (${attended_lessons})
WHERE stu_id IS NOT NULL AND regexp_full_match(left(class_time, 10), '\d{4}-\d\d-\d\d')
        AND try_cast(left(class_time, 10) AS DATE) >= DATE '0001-01-01'
