-- Lessons credited after a withdrawal under each reading of the range.
SELECT city_id, stu_id, cla_id,
    count(*) FILTER (cuc_no BETWEEN cuc_start_no AND cuc_end_no) AS inclusive_lessons,
    count(*) FILTER (cuc_no >= cuc_start_no AND cuc_no < cuc_end_no) AS exclusive_lessons,
    count(*) FILTER ((cuc_end_no >= cuc_no)::INT >= cuc_start_no) AS literal_lessons
FROM (${enrolment_spans}) LEFT JOIN (${held_lessons}) USING (city_id, cla_id)
WHERE kind = 'refund'
GROUP BY ALL
