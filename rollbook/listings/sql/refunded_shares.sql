-- The lessons kept and the share given back in each refund.
SELECT city_id, stu_id, rc_cla_id, reg_cuc_cnt::BIGINT - ret_cuc_cnt AS lessons_kept,
    ret_cuc_cnt / nullif(reg_cuc_cnt, 0) * 100 AS percent_refunded
FROM dw_stu_ret_info
