-- The held lessons that each distinct booking of an eligible class covers.
WITH packages AS (
    SELECT kind, city_id, cla_id, reg_cuc_cnt, ret_cuc_cnt, count(*) AS bookings
    FROM (${bookings_to_date}) GROUP BY ALL
)
SELECT packages.*, cuc_id, cuc_no
FROM packages
JOIN (${started_classes}) USING (city_id, cla_id)
JOIN (${held_lessons}) USING (city_id, cla_id)
WHERE cuc_no > total_cuc_cnt - reg_cuc_cnt
    AND (kind = 'paid' OR cuc_no <= total_cuc_cnt - ret_cuc_cnt + 1)
