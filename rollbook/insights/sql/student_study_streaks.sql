-- Each student's longest run of active weeks and longest break.
WITH mondays AS (
    SELECT DISTINCT city_id, stu_id, date_trunc('week', lesson_day)::DATE AS monday
    FROM (${dated_lessons})
), marked AS (
    SELECT *, monday - (7 * row_number() OVER by_week)::INT AS run,
        (monday - lag(monday) OVER by_week) // 7 - 1 AS skipped
    FROM mondays
    WINDOW by_week AS (PARTITION BY city_id, stu_id ORDER BY monday)
), runs AS (
    SELECT city_id, stu_id, run, count(*) AS size, min(monday) AS monday, max(skipped) AS skipped
    FROM marked GROUP BY ALL
)
SELECT city_id, stu_id, sum(size)::BIGINT AS active_weeks, max(size) AS streak_weeks,
    first(monday ORDER BY size DESC, monday) AS streak_start,
    coalesce(max(skipped), 0) AS break_weeks
FROM runs GROUP BY ALL
