-- Classes of a regular term and a known delivery mode.
SELECT city_id, cla_id, class_type, term_id, cla_s_date
FROM dw_class WHERE term_id IN ('1', '2', '3', '4', '5') AND class_type IN ('1', '2', '4')
