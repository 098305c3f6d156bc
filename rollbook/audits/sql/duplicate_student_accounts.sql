-- Accounts opened for one name on one day in one branch.
WITH named AS (
    SELECT city_id, stu_id, create_time, left(create_time, 10) AS signup_day,
        translate(regexp_replace(stu_real_name, '[0-9,()（） \t\n\r\x{3000}]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key
    FROM dw_student
    WHERE name_key <> '' AND regexp_full_match(signup_day, '\d{4}-\d\d-\d\d')
        AND try_cast(signup_day AS DATE) >= DATE '0001-01-01'
), namesakes AS (
    SELECT city_id, name_key, signup_day, first(stu_id ORDER BY create_time, stu_id) AS keep_id,
        count(DISTINCT stu_id) AS accounts
    FROM named GROUP BY ALL
)
SELECT DISTINCT city_id, name_key, signup_day, stu_id, keep_id, accounts
FROM named JOIN namesakes USING (city_id, name_key, signup_day)
WHERE accounts > 1
