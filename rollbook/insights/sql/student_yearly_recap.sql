-- Each student's calendar years, with a running total.
WITH yearly AS (
    SELECT city_id, stu_id, year(lesson_day)::INT AS study_year, count(*) AS lessons,
        (2.6 * count(*))::DOUBLE AS hours, count(DISTINCT lesson_day) AS study_days,
        count(DISTINCT cla_id) AS classes, count(DISTINCT subj_id) AS subjects,
        count(DISTINCT tea_id) AS teachers
    FROM (${dated_lessons}) GROUP BY ALL
), year_before AS (
    SELECT city_id, stu_id, study_year + 1 AS study_year, lessons AS earlier FROM yearly
)
SELECT yearly.*,
    (sum(lessons) OVER (PARTITION BY city_id, stu_id ORDER BY study_year))::BIGINT
        AS running_lessons,
    lessons - coalesce(earlier, 0) AS lesson_change
FROM yearly LEFT JOIN year_before USING (city_id, stu_id, study_year)
