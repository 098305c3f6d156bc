-- Calendar years since each active teacher and tutor was hired.
SELECT city_id, role, tea_id,
    (year(DATE '${as_of}') - try_cast(regexp_extract(create_time, '^\d{4}') AS INT))::INT
        AS service_years
FROM (${active_staff})
