-- Each table's rows before and after cleaning, and its ids that are both in use and not.
WITH named AS (
    SELECT DISTINCT city_id, true AS has_usual_name FROM dw_student WHERE city_name <> ''
), orders AS (
    SELECT * REPLACE (if(has_usual_name, '', city_name) AS city_name)
    FROM dw_regist LEFT JOIN named USING (city_id)
), refunds AS (
    SELECT * REPLACE (if(has_usual_name, '', city_name) AS city_name)
    FROM dw_stu_ret_info LEFT JOIN named USING (city_id)
), statuses AS (
    SELECT 'dw_student' AS table_name, city_id, stu_id AS id, is_del = '0' AS in_use FROM dw_student
    UNION ALL SELECT 'dw_teacher', city_id, tea_id, tea_state = '0' FROM dw_teacher
    UNION ALL SELECT 'dw_tutor', city_id, tutor_id, is_freeze = '0' FROM dw_tutor
    UNION ALL SELECT 'dw_curriculum', city_id, cuc_id, true FROM dw_curriculum
    UNION ALL
    SELECT 'dw_class', city_id, cla_id, is_del = '0' AND is_lvl_can = '0' AND is_cla_clo = '0'
    FROM dw_class
), ids AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT in_use IS TRUE) = 2 AS conflict
    FROM statuses GROUP BY table_name, city_id, id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS source_rows, count(copies) AS clean_rows,
    count(*) FILTER (conflict) AS flag_conflicts
FROM unnest(['dw_student', 'dw_teacher', 'dw_tutor', 'dw_curriculum', 'dw_class']) AS t(table_name)
LEFT JOIN ids USING (table_name) GROUP BY table_name
UNION ALL SELECT 'dw_regist', count(*), count(DISTINCT orders), 0 FROM orders
UNION ALL SELECT 'dw_stu_ret_info', count(*), count(DISTINCT refunds), 0 FROM refunds
