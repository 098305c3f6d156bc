-- Per teacher and year, the seats followed by another class of the subject within 180 days.
WITH seats AS (
    SELECT DISTINCT city_id, stu_id, cla_id, tea_id, subj_id, try_cast(cla_s_date AS DATE) AS begins
    FROM (${student_scope}) JOIN (${valid_classes}) USING (city_id, cla_id)
    WHERE stu_id IS NOT NULL AND tea_id IS NOT NULL AND subj_id IS NOT NULL
        AND regexp_full_match(cla_s_date, '\d{4}-\d\d-\d\d')
        AND try_cast(cla_s_date AS DATE) >= DATE '0001-01-01'
), outcomes AS (
    SELECT seat.*, count(later.cla_id) > 0 AS is_renewed,
        bool_or(later.tea_id = seat.tea_id) AS is_kept
    FROM seats AS seat
    LEFT JOIN seats AS later ON later.city_id = seat.city_id AND later.stu_id = seat.stu_id
        AND later.subj_id = seat.subj_id AND later.cla_id <> seat.cla_id
        AND later.begins - seat.begins BETWEEN 1 AND 180
    WHERE seat.begins <= DATE '${as_of}'
    GROUP BY ALL
)
SELECT city_id, tea_id, year(begins)::INT AS start_year, count(*) AS seats,
    count(*) FILTER (is_renewed) AS renewed, count(*) FILTER (is_kept) AS kept,
    count(*) FILTER (is_renewed) / count(*) AS renewal_rate
FROM outcomes GROUP BY ALL
