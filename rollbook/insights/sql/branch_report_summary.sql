-- The student report by branch and segment, with branch and school totals.
SELECT CASE grouping(city_id, class_type) WHEN 0 THEN 'segment' WHEN 1 THEN 'branch' ELSE 'school'
    END AS level,
    city_id, class_type, count(*) AS report_rows, sum(stu_curriculum_amounts)::BIGINT AS lessons,
    median(stu_curriculum_amounts) AS median_lessons, avg(stu_study_years) AS mean_years,
    count(stu_first_online_class_time) AS online_rows
FROM (${student_report})
GROUP BY ROLLUP (city_id, class_type) HAVING count(*) > 0
