-- Active students in the order they joined, per spelling of their branch.
SELECT city_id, city_name, stu_id, stu_name, create_time AS stu_register_time,
    (row_number() OVER joined)::INT AS stu_city_rank,
    (year(DATE '${as_of}') - try_cast(regexp_extract(create_time, '^\d{4}') AS INT))::INT
        AS stu_study_years
FROM (
    SELECT *, regexp_replace(stu_real_name, '[0-9,()（）]', '', 'g') AS stu_name
    FROM (${active_students})
)
WINDOW joined AS (
    PARTITION BY city_id, city_name ORDER BY create_time, stu_id, stu_name NULLS FIRST
)
