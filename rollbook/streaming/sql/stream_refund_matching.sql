-- Each refund with the orders for its seat in the 180 days before.
SELECT city_id, stu_id, cur_cla_id AS cla_id, orders.moment AS reg_time,
    refunds.moment AS refund_time,
    date_diff('second', try_cast(orders.moment AS TIMESTAMP), try_cast(refunds.moment AS TIMESTAMP))
        AS seconds_between,
    ret_cla_type, ret_cuc_cnt
FROM (${timed_orders}) AS orders JOIN (${timed_refunds}) AS refunds USING (city_id, stu_id)
WHERE cur_cla_id = rc_cla_id AND seconds_between BETWEEN 0 AND 180 * 24 * 3600
