-- What a week changes for each teacher and tutor.
SELECT tea_city_id, tea_id,
    CASE
        WHEN earlier.entries IS NULL THEN 'inserted'
        WHEN earlier.entries IS DISTINCT FROM later.entries THEN 'updated'
        ELSE 'unchanged'
    END AS outcome,
    earlier.lessons AS old_lessons, later.lessons AS new_lessons, len(later.entries) AS report_rows
FROM (${staff_report_rows@2018-01-08}) AS later
LEFT JOIN (${staff_report_rows@2018-01-01}) AS earlier USING (tea_city_id, tea_id)
