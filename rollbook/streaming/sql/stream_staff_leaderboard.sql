-- Each branch's ten busiest teachers and tutors once the stream is exhausted.
SELECT city_id, (row_number() OVER busiest)::INT AS place, tea_id, tea_cuc_amounts
FROM (${staff_totals})
WINDOW busiest AS (PARTITION BY city_id ORDER BY tea_cuc_amounts DESC, tea_id)
QUALIFY place <= 10
