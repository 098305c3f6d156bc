-- The Kaplan-Meier estimate of not having withdrawn, per delivery mode.
WITH seats AS (
    SELECT city_id, stu_id, cla_id, class_type, count(DISTINCT cuc_no) AS lessons
    FROM (${attended_lessons}) WHERE stu_id IS NOT NULL GROUP BY ALL
), withdrawals AS (
    SELECT DISTINCT city_id, stu_id, cla_id, kind FROM (${enrolment_spans}) WHERE kind = 'refund'
), lengths AS (
    SELECT class_type, lessons,
        (sum(count(*)) OVER (PARTITION BY class_type ORDER BY lessons DESC))::BIGINT AS at_risk,
        count(kind) AS refunds
    FROM seats LEFT JOIN withdrawals USING (city_id, stu_id, cla_id)
    GROUP BY class_type, lessons
)
SELECT *, product(1 - refunds / at_risk) OVER (PARTITION BY class_type ORDER BY lessons) AS survival
FROM lengths
