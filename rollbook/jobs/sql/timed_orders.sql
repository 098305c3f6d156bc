-- The enrolment orders with a real time.
SELECT *, left(reg_time, 19) AS moment FROM dw_regist
WHERE regexp_matches(reg_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND try_cast(left(reg_time, 10) AS DATE) >= DATE '0001-01-01'
