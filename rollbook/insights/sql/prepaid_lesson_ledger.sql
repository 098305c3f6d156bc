-- Each branch's monthly books, from one row per ticket.
WITH days AS (
    SELECT text, try_cast(left(text, 10) AS DATE) AS day
    FROM (
        SELECT reg_time AS text FROM dw_regist UNION SELECT refund_time FROM dw_stu_ret_info
        UNION SELECT cuc_date FROM dw_curriculum
    )
    WHERE regexp_full_match(left(text, 10), '\d{4}-\d\d-\d\d') AND day >= DATE '0001-01-01'
), sales AS (
    SELECT city_id, stu_id, cur_cla_id AS cla_id, min(day) AS sold
    FROM dw_regist JOIN days ON text = reg_time GROUP BY ALL
), lessons AS (
    SELECT city_id, cla_id, cuc_no, min(day) AS due
    FROM dw_curriculum JOIN days ON text = cuc_date GROUP BY ALL
), tickets AS (
    SELECT city_id, stu_id, cla_id, cuc_no, sold, due,
        min(day) FILTER (total_cuc_cnt - ret_cuc_cnt + 1 <= cuc_no) AS given_back
    FROM (${bookings_to_date})
    JOIN (${started_classes}) USING (city_id, cla_id)
    JOIN lessons USING (city_id, cla_id)
    JOIN sales USING (city_id, stu_id, cla_id)
    LEFT JOIN days ON text = booking_time
    WHERE cuc_no >= total_cuc_cnt - reg_cuc_cnt + 1
    GROUP BY ALL
), events AS (
    FROM (
        SELECT city_id, 'sold' AS event, sold AS day FROM tickets
        UNION ALL
        SELECT city_id, 'refunded', greatest(sold, given_back) FROM tickets WHERE given_back <= due
        UNION ALL
        SELECT city_id, 'taught', greatest(sold, due) FROM tickets
        WHERE given_back IS NULL OR given_back > due
    )
    WHERE day <= DATE '${as_of}'
), months AS (
    SELECT city_id, strftime(unnest(generate_series(
        date_trunc('month', min(day))::TIMESTAMP, TIMESTAMP '${as_of}', INTERVAL 1 MONTH
    )), '%Y-%m') AS ledger_month
    FROM events GROUP BY city_id
), books AS (
    SELECT city_id, ledger_month, count(*) FILTER (event = 'sold') AS sold,
        count(*) FILTER (event = 'taught') AS taught,
        count(*) FILTER (event = 'refunded') AS refunded
    FROM months
    LEFT JOIN (SELECT *, strftime(day, '%Y-%m') AS ledger_month FROM events)
        USING (city_id, ledger_month)
    GROUP BY ALL
)
SELECT *, (sum(sold - taught - refunded) OVER so_far)::BIGINT AS owed
FROM books
WINDOW so_far AS (PARTITION BY city_id ORDER BY ledger_month)
