-- What each report's tables hold after publishing.
SELECT 'student' AS report, count(*) AS staged_rows, count(*) AS published_rows,
    coalesce(sum(stu_curriculum_amounts), 0)::BIGINT AS published_lessons
FROM (${student_report})
UNION ALL
SELECT 'staff', count(*), count(*), coalesce(sum(tea_cuc_amounts), 0)::BIGINT FROM (${staff_report})
