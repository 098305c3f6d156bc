-- Rejected orders with the first reason that applies.
WITH students AS (
    SELECT DISTINCT city_id, stu_id, true AS student_known FROM dw_student
), classes AS (
    SELECT city_id, cla_id AS cur_cla_id, true AS class_known, max(total_cuc_cnt) AS planned
    FROM dw_class GROUP BY ALL
), orders AS (
    SELECT *, row_number() OVER (PARTITION BY entry) AS copy_no,
        regexp_matches(reg_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND try_cast(left(reg_time, 10) AS DATE) >= DATE '0001-01-01' AS timed
    FROM dw_regist AS entry
)
SELECT orders.* EXCLUDE (copy_no, timed),
    CASE
        WHEN coalesce(stu_id, '') = '' OR coalesce(cur_cla_id, '') = '' THEN 'missing_id'
        WHEN pay_flag IS NULL OR pay_flag NOT IN ('0', '1') THEN 'bad_flag'
        WHEN timed IS NOT TRUE THEN 'bad_time'
        WHEN student_known IS NULL THEN 'unknown_student'
        WHEN class_known IS NULL THEN 'unknown_class'
        WHEN reg_cuc_cnt IS NULL OR reg_cuc_cnt < 1 OR reg_cuc_cnt > planned THEN 'bad_count'
        WHEN copy_no > 1 THEN 'repeat'
    END AS reason
FROM orders LEFT JOIN students USING (city_id, stu_id) LEFT JOIN classes USING (city_id, cur_cla_id)
WHERE reason IS NOT NULL
