-- Twenty PageRank iterations over the steps that students take from teacher to teacher.
WITH RECURSIVE meetings AS (
    SELECT city_id, stu_id, tea_id, min(class_time) AS met
    FROM (${student_lessons})
    WHERE stu_id IS NOT NULL AND tea_id IS NOT NULL AND class_time IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT city_id, lag(tea_id) OVER (PARTITION BY city_id, stu_id ORDER BY met, tea_id) AS src,
        tea_id AS dst
    FROM meetings QUALIFY src IS NOT NULL
), edges AS (
    SELECT city_id, src, dst, count(*) / sum(count(*)) OVER (PARTITION BY city_id, src) AS share
    FROM steps GROUP BY city_id, src, dst
), teachers AS (
    SELECT city_id, tea_id, count(*) FILTER (side = 'dst') AS inflow,
        bool_and(side = 'dst') AS dead_end, count(*) OVER (PARTITION BY city_id) AS n
    FROM steps UNPIVOT (tea_id FOR side IN (src, dst))
    GROUP BY city_id, tea_id
), scores AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM teachers
    UNION ALL
    SELECT city_id, tea_id, inflow, dead_end, n, iteration + 1,
        0.15 / n + 0.85 * (
            coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER (PARTITION BY city_id) / n
        )
    FROM scores
    LEFT JOIN (
        SELECT edges.city_id, dst AS tea_id, sum(score * share) AS received
        FROM scores JOIN edges ON edges.city_id = scores.city_id AND src = scores.tea_id
        GROUP BY ALL
    ) USING (city_id, tea_id)
    WHERE iteration < 20
)
SELECT city_id, tea_id, inflow, score FROM scores WHERE iteration = 20
