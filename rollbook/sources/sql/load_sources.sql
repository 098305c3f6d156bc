-- Rows, nulls and empty texts of every source column.
WITH cells AS (
    SELECT 'dw_student' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dw_student)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dw_regist', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dw_regist)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dw_stu_ret_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dw_stu_ret_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dw_class', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dw_class)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dw_curriculum', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dw_curriculum)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dw_teacher', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dw_teacher)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dw_tutor', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dw_tutor)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal_position::INT AS column_no,
    if(data_type = 'INTEGER', 'int', 'string') AS data_type,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('dw_student', 'dw_regist', 'dw_stu_ret_info', 'dw_class', 'dw_curriculum',
    'dw_teacher', 'dw_tutor')
GROUP BY ALL
