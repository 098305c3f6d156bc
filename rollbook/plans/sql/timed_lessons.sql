-- The timetable rows with a real date and time of day.
SELECT *, cuc_date || ' ' || cuc_s_time AS begins, try_cast(begins || ':00' AS TIMESTAMP) AS moment
FROM dw_curriculum
WHERE regexp_full_match(cuc_s_time, '([01]\d|2[0-3]):[0-5]\d')
    AND regexp_full_match(cuc_date, '\d{4}-\d\d-\d\d')
        AND try_cast(cuc_date AS DATE) >= DATE '0001-01-01'
