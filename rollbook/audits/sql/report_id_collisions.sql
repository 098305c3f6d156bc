-- People who share a report id.
WITH people (kind, city_id, local_id) AS (
    SELECT 'student', city_id, stu_id FROM dw_student
    UNION SELECT 'staff', city_id, tea_id FROM (${staff_rows})
)
SELECT kind, city_id || local_id AS id, city_id, local_id,
    count(*) OVER (PARTITION BY kind, city_id || local_id) AS holders
FROM people
QUALIFY holders > 1
