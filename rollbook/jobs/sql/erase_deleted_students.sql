-- What erasing the deleted accounts does to each table and branch.
WITH erased AS (
    SELECT city_id, stu_id FROM dw_student WHERE is_del = '1'
    EXCEPT SELECT city_id, stu_id FROM dw_student WHERE is_del = '0'
), named AS (
    SELECT 'dw_student' AS source, city_id, stu_id FROM dw_student
    UNION ALL SELECT 'dw_student_contact', city_id, stu_id FROM dw_student_contact
    UNION ALL SELECT 'dw_regist', city_id, stu_id FROM dw_regist
    UNION ALL SELECT 'dw_stu_ret_info', city_id, stu_id FROM dw_stu_ret_info
)
SELECT source, city_id, count(*) AS rows_before,
    count(*) FILTER (erased.stu_id IS NULL OR source NOT LIKE 'dw_student%') AS rows_after,
    count(erased.stu_id) AS erased_rows, count(DISTINCT erased.stu_id) AS erased_accounts,
    count(DISTINCT named.stu_id) FILTER (erased.stu_id IS NULL) AS students_after
FROM named LEFT JOIN erased USING (city_id, stu_id)
GROUP BY source, city_id
