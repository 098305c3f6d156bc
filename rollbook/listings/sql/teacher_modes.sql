-- The delivery modes in which each teacher leads valid classes.
SELECT city_id, tea_id, sum(DISTINCT class_type::INT)::BIGINT AS mode_mask
FROM (${valid_classes}) WHERE tea_id IS NOT NULL GROUP BY ALL
