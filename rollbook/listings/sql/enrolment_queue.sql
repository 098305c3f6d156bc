-- The order in which the paid enrolments of each class came in.
SELECT city_id, cur_cla_id, stu_id, reg_time, (row_number() OVER arrival)::INT AS queue_no
FROM dw_regist WHERE pay_flag = '1' AND cur_cla_id IS NOT NULL
WINDOW arrival AS (
    PARTITION BY city_id, cur_cla_id ORDER BY reg_time NULLS FIRST, stu_id NULLS FIRST
)
