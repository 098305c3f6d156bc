-- Every teacher and tutor row.
SELECT city_id, city_name, role, tea_id, tea_name, emp_no FROM (${staff_rows})
