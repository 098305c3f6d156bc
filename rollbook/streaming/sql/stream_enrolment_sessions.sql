-- Each student's orders in sessions that end with a pause of over 30 minutes.
WITH marked AS (
    SELECT *, moment::TIMESTAMP > lag(moment::TIMESTAMP) OVER in_time + INTERVAL 30 MINUTE AS opens
    FROM (${timed_orders}) WHERE stu_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY city_id, stu_id ORDER BY moment)
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY city_id, stu_id ORDER BY moment) AS session_no
    FROM marked
)
SELECT city_id, stu_id, min(moment) AS session_start, max(moment) AS session_end,
    count(*) AS order_rows, count(*) FILTER (pay_flag = '1') AS paid_rows,
    count(DISTINCT cur_cla_id) AS classes
FROM numbered
GROUP BY city_id, stu_id, session_no
