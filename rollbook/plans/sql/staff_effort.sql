-- The standing of all staff by lessons, measured against the branch's teachers.
WITH ranked AS (
    SELECT city_id, tea_id, (row_number() OVER busiest)::INT AS tea_strive_rank
    FROM (${staff_totals})
    WINDOW busiest AS (PARTITION BY city_id ORDER BY tea_cuc_amounts DESC, tea_id)
), sizes AS (
    SELECT city_id, count(*) AS city_teacher_nums FROM (${teacher_seniority}) GROUP BY ALL
), shares AS (
    SELECT *, ((1 - tea_strive_rank / city_teacher_nums) * 100)::VARCHAR::DECIMAL(38, 24) AS share
    FROM ranked JOIN sizes USING (city_id)
)
SELECT * EXCLUDE (share),
    regexp_replace(round(share, 2)::VARCHAR, '0$', '') || '%' AS tea_strive_ratio
FROM shares
