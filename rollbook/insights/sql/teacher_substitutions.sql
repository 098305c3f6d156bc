-- Lessons credited to each lead teacher against those they gave.
WITH entries AS (
    SELECT DISTINCT city_id, cla_id, cuc_id, class.tea_id AS leader, lesson.tea_id AS giver
    FROM (${eligible_classes}) AS class JOIN (${held_lessons}) AS lesson USING (city_id, cla_id)
), led AS (
    SELECT city_id, leader AS tea_id, count(*) AS credited,
        count(*) FILTER (giver = leader) AS given_own,
        count(*) FILTER (giver <> leader) AS covered_by_others,
        count(*) FILTER (giver IS NULL) AS unstaffed
    FROM entries WHERE leader IS NOT NULL GROUP BY ALL
), given AS (
    SELECT city_id, giver AS tea_id,
        count(*) FILTER (giver IS DISTINCT FROM leader) AS covered_for_others
    FROM entries WHERE giver IS NOT NULL GROUP BY ALL
)
SELECT city_id, tea_id, coalesce(COLUMNS(* EXCLUDE (city_id, tea_id)), 0)
FROM led FULL JOIN given USING (city_id, tea_id)
