-- Class rows that are live and regular, started or not.
SELECT * FROM dw_class
WHERE is_del = '0' AND is_lvl_can = '0' AND is_cla_clo = '0'
    AND term_id IN ('1', '2', '3', '4', '5') AND class_type IN ('1', '2', '4')
