-- How many of each year's new students study in each later year.
WITH students AS (
    SELECT city_id, stu_id, year(min(lesson_day)) AS first_year, list(year(lesson_day)) AS active
    FROM (${dated_lessons}) GROUP BY ALL
), followed AS (
    SELECT *, unnest(generate_series(first_year, year(DATE '${as_of}'))) AS later_year FROM students
)
SELECT city_id, first_year::INT AS cohort_year, (later_year - first_year)::INT AS years_later,
    count(*) AS cohort_size, count(*) FILTER (list_contains(active, later_year)) AS retained,
    count(*) FILTER (list_contains(active, later_year)) / count(*) AS retention
FROM followed GROUP BY ALL
