-- Each month's new students from sign-up to payment to their first lesson.
WITH signups AS (
    SELECT city_id, stu_id, min(left(create_time, 10)) AS signed_up
    FROM (${active_students})
    WHERE regexp_full_match(left(create_time, 10), '\d{4}-\d\d-\d\d')
        AND try_cast(left(create_time, 10) AS DATE) >= DATE '0001-01-01'
    GROUP BY ALL
), payments AS (
    SELECT city_id, stu_id, min(left(reg_time, 10)) AS paid_on
    FROM signups JOIN dw_regist USING (city_id, stu_id)
    WHERE pay_flag = '1' AND left(reg_time, 10) BETWEEN signed_up AND '${as_of}'
        AND regexp_full_match(left(reg_time, 10), '\d{4}-\d\d-\d\d')
        AND try_cast(left(reg_time, 10) AS DATE) >= DATE '0001-01-01'
    GROUP BY ALL
), starts AS (
    SELECT city_id, stu_id, min(lesson_day) AS started_on
    FROM payments JOIN (${dated_lessons}) USING (city_id, stu_id)
    WHERE lesson_day >= paid_on::DATE
    GROUP BY ALL
)
SELECT city_id, left(signed_up, 7) AS signup_month, count(*) AS signups, count(paid_on) AS paid,
    count(started_on) AS started, avg(paid_on::DATE - signed_up::DATE) AS mean_days_to_pay,
    avg(started_on - signed_up::DATE) AS mean_days_to_start
FROM signups LEFT JOIN payments USING (city_id, stu_id) LEFT JOIN starts USING (city_id, stu_id)
GROUP BY ALL
