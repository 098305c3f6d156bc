-- The percentage of their branch that signed up after each student.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY create_time, stu_id) AS place,
        ((1 - place / city_stu_num) * 100)::VARCHAR::DECIMAL(38, 24) AS share
    FROM (${students_with_branch_size})
)
SELECT city_id, stu_id, place::INT AS signup_rank,
    regexp_replace(round(share, 2)::VARCHAR, '0$', '') || '%' AS ahead_of
FROM ranked
