-- One day of the history table.
SELECT '${as_of}' AS as_of, city_id, effort.stu_id, stu_curriculum_amounts, stu_strive_rank,
    stu_strive_ratio
FROM (SELECT *, [stu_id] AS student FROM (${student_effort})) AS effort
JOIN (SELECT *, [stu_id] AS student FROM (${student_totals})) USING (city_id, student)
