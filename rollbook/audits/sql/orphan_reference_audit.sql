-- Ids that are null or point nowhere, per link and branch.
WITH pointers (link, target, city_id, id) AS (
    SELECT 'dw_regist.stu_id', 'student', city_id, stu_id FROM dw_regist
    UNION ALL SELECT 'dw_regist.cur_cla_id', 'class', city_id, cur_cla_id FROM dw_regist
    UNION ALL SELECT 'dw_stu_ret_info.stu_id', 'student', city_id, stu_id FROM dw_stu_ret_info
    UNION ALL SELECT 'dw_stu_ret_info.rc_cla_id', 'class', city_id, rc_cla_id FROM dw_stu_ret_info
    UNION ALL SELECT 'dw_curriculum.cla_id', 'class', city_id, cla_id FROM dw_curriculum
    UNION ALL SELECT 'dw_curriculum.tea_id', 'teacher', city_id, tea_id FROM dw_curriculum
    UNION ALL SELECT 'dw_class.tea_id', 'teacher', city_id, tea_id FROM dw_class
    UNION ALL SELECT 'dw_class.tutor_id', 'tutor', city_id, tutor_id FROM dw_class
), targets (target, city_id, id, known) AS (
    SELECT 'student', city_id, stu_id, true FROM dw_student
    UNION SELECT 'class', city_id, cla_id, true FROM dw_class
    UNION SELECT 'teacher', city_id, tea_id, true FROM dw_teacher
    UNION SELECT 'tutor', city_id, tutor_id, true FROM dw_tutor
)
SELECT link, city_id, count(*) AS row_count, count(*) - count(id) AS null_rows,
    count(id) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (known IS NULL) AS orphan_ids
FROM pointers LEFT JOIN targets USING (target, city_id, id)
GROUP BY ALL
