-- One rank per active teacher or tutor row of a branch.
SELECT city_id, tea_id, (row_number() OVER hired)::INT AS tea_city_rank
FROM (${active_staff})
WINDOW hired AS (PARTITION BY city_id ORDER BY left(create_time, 10), emp_no NULLS FIRST, tea_id)
