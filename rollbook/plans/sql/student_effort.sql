-- The percentage of their branch that each student outworked.
WITH ranked AS (
    SELECT city_id, stu_id, (row_number() OVER busiest)::INT AS stu_strive_rank
    FROM (${student_totals})
    WINDOW busiest AS (
        PARTITION BY city_id ORDER BY stu_curriculum_amounts DESC, stu_id NULLS FIRST
    )
), sizes AS (
    SELECT city_id, count(*) AS city_stu_num FROM (${active_students}) GROUP BY ALL
), shares AS (
    SELECT *, ((1 - stu_strive_rank / city_stu_num) * 100)::VARCHAR::DECIMAL(38, 24) AS share
    FROM ranked JOIN sizes USING (city_id)
)
SELECT * EXCLUDE (share),
    regexp_replace(round(share, 2)::VARCHAR, '0$', '') || '%' AS stu_strive_ratio
FROM shares
