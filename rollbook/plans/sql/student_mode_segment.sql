-- The delivery modes each student ever booked.
WITH masks AS (
    SELECT city_id, stu_id, sum(DISTINCT class_type::INT)::BIGINT AS mode_mask
    FROM (${bookings}) JOIN (${valid_classes}) USING (city_id, cla_id)
    GROUP BY ALL
)
SELECT masks.*, segment AS class_type FROM masks JOIN (${segments}) USING (mode_mask)
