-- Keys on several rows of one table, and ids shared by a teacher and a tutor.
WITH keyed AS (
    SELECT 'dw_student' AS source, city_id, stu_id AS local_id, count(*) AS row_count,
        count(DISTINCT entry) AS versions
    FROM dw_student AS entry GROUP BY ALL
    UNION ALL SELECT 'dw_class', city_id, cla_id, count(*), count(DISTINCT entry)
    FROM dw_class AS entry GROUP BY ALL
    UNION ALL SELECT 'dw_curriculum', city_id, cuc_id, count(*), count(DISTINCT entry)
    FROM dw_curriculum AS entry GROUP BY ALL
    UNION ALL SELECT 'dw_teacher', city_id, tea_id, count(*), count(DISTINCT entry)
    FROM dw_teacher AS entry GROUP BY ALL
    UNION ALL SELECT 'dw_tutor', city_id, tutor_id, count(*), count(DISTINCT entry)
    FROM dw_tutor AS entry GROUP BY ALL
)
SELECT * FROM keyed WHERE row_count > 1
UNION ALL
SELECT 'staff', city_id, local_id, sum(row_count)::BIGINT, sum(versions)::BIGINT
FROM keyed WHERE source IN ('dw_teacher', 'dw_tutor')
GROUP BY city_id, local_id HAVING count(*) = 2
