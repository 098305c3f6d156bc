-- Paid enrolments and refunds after the start, whatever their time.
SELECT 'paid' AS kind, city_id, city_name, stu_id, cur_cla_id AS cla_id, reg_time AS booking_time,
    reg_cuc_cnt, NULL::INT AS ret_cuc_cnt
FROM dw_regist WHERE pay_flag = '1'
UNION ALL
SELECT 'refund', city_id, city_name, stu_id, rc_cla_id, refund_time, reg_cuc_cnt, ret_cuc_cnt
FROM dw_stu_ret_info WHERE ret_cla_type = '2'
