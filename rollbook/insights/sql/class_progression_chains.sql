-- Each class with the class it continues, and the first class of that chain.
WITH RECURSIVE lessons AS (
    ${dated_lessons}
), classes AS (
    SELECT city_id, cla_id, min(lesson_day) AS begins, min(subj_id) AS subject
    FROM lessons GROUP BY ALL
), seats AS (
    SELECT DISTINCT classes.*, stu_id FROM lessons JOIN classes USING (city_id, cla_id)
), candidates AS (
    SELECT city_id, later.cla_id, earlier.cla_id AS other_id, earlier.begins, count(*) AS shared
    FROM seats AS later JOIN seats AS earlier USING (city_id, stu_id, subject)
    WHERE earlier.begins < later.begins
    GROUP BY ALL
), steps AS (
    SELECT city_id, cla_id, first(other_id ORDER BY shared DESC, begins DESC, other_id) AS other_id
    FROM candidates WHERE shared >= 3 GROUP BY ALL
), chains (city_id, cla_id, previous_id, root_id, depth) AS (
    SELECT city_id, cla_id, NULL::VARCHAR, cla_id, 0
    FROM classes ANTI JOIN steps USING (city_id, cla_id)
    UNION ALL
    SELECT steps.*, root_id, depth + 1
    FROM chains JOIN steps ON steps.city_id = chains.city_id AND other_id = chains.cla_id
)
SELECT * FROM chains
