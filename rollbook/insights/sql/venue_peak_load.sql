-- The most classroom lessons that run at once, per venue and month.
WITH slots AS (
    SELECT DISTINCT city_id, venue_id, cla_id, begins, moment
    FROM (${timed_lessons}) JOIN (${valid_classes}) USING (city_id, cla_id)
    WHERE class_type IN ('2', '4') AND venue_id IS NOT NULL
), loads AS (
    SELECT slot.*, count(*) AS running
    FROM slots AS slot JOIN slots AS other USING (city_id, venue_id)
    WHERE date_diff('minute', other.moment, slot.moment) BETWEEN 0 AND 155
    GROUP BY ALL
)
SELECT city_id, venue_id, left(begins, 7) AS lesson_month, count(*) AS lessons,
    max(running) AS rooms, first(begins ORDER BY running DESC, begins) AS peak_start
FROM loads GROUP BY ALL
