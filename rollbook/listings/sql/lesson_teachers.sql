-- Every lesson with the name of who gives it.
SELECT city_id, cla_id, cuc_id, tea_id,
    regexp_replace(tea_real_name, '[0-9,()（）]', '', 'g') AS tea_name
FROM dw_curriculum LEFT JOIN dw_teacher USING (city_id, tea_id)
