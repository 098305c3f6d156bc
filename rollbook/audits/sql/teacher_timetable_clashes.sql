-- Lessons of one teacher that start less than a lesson's 156 minutes apart.
WITH slots AS (SELECT DISTINCT city_id, tea_id, cuc_id, begins, moment FROM (${timed_lessons}))
SELECT city_id, tea_id, a.cuc_id AS first_cuc_id, a.begins AS first_start,
    b.cuc_id AS second_cuc_id, b.begins AS second_start,
    (156 - date_diff('minute', a.moment, b.moment))::INT AS overlap_minutes
FROM slots AS a JOIN slots AS b USING (city_id, tea_id)
WHERE a.cuc_id <> b.cuc_id AND (a.begins, a.cuc_id) < (b.begins, b.cuc_id) AND overlap_minutes > 0
