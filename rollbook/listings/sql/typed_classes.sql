-- Classes with numeric codes and a start date.
SELECT city_id, cla_id,
    try_cast(regexp_extract(class_type, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS class_type,
    try_cast(regexp_extract(term_id, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS term_id,
    CASE WHEN regexp_full_match(cla_s_date, '\d{4}-\d\d-\d\d')
        AND try_cast(cla_s_date AS DATE) >= DATE '0001-01-01' THEN try_cast(cla_s_date AS DATE)
    END AS start_day
FROM dw_class
