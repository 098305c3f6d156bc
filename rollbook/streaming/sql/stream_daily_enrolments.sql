-- Orders and payments per branch and day once the stream is exhausted.
SELECT city_id,
    CASE WHEN regexp_full_match(left(reg_time, 10), '\d{4}-\d\d-\d\d')
        AND try_cast(left(reg_time, 10) AS DATE) >= DATE '0001-01-01'
        THEN try_cast(left(reg_time, 10) AS DATE)
    END AS reg_day,
    count(*) AS order_rows, count(*) FILTER (pay_flag = '1') AS paid_rows,
    coalesce(sum(reg_cuc_cnt) FILTER (pay_flag = '1'), 0)::BIGINT AS paid_lessons
FROM dw_regist
GROUP BY ALL
