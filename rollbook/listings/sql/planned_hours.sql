-- The hours that each class's planned lessons come to.
SELECT city_id, cla_id, total_cuc_cnt, (2.6 * total_cuc_cnt)::DOUBLE AS planned_hours FROM dw_class
