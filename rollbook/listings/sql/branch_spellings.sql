-- The spellings of each branch's name.
SELECT DISTINCT city_id, city_name FROM dw_student
