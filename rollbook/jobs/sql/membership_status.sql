-- The latest state of every class membership.
WITH events AS (
    SELECT city_id, stu_id, cur_cla_id AS cla_id, 'paid' AS status, moment
    FROM (${timed_orders}) WHERE pay_flag = '1'
    UNION ALL
    SELECT city_id, stu_id, rc_cla_id, 'refunded', moment FROM (${timed_refunds})
)
SELECT city_id, stu_id, cla_id,
    first(status ORDER BY moment DESC, status = 'refunded' DESC) AS status,
    max(moment) AS status_time, min(moment) AS first_time
FROM events WHERE stu_id IS NOT NULL AND cla_id IS NOT NULL
GROUP BY ALL
