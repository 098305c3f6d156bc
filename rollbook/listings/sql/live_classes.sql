-- Classes that are neither deleted, cancelled nor closed.
SELECT city_id, cla_id, class_type, term_id, cla_s_date
FROM dw_class WHERE is_del = '0' AND is_lvl_can = '0' AND is_cla_clo = '0'
