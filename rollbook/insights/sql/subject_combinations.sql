-- Sets of subjects that at least one student in 200 took.
WITH RECURSIVE taken AS (
    SELECT DISTINCT city_id, stu_id, subj_id
    FROM (${student_lessons}) WHERE stu_id IS NOT NULL AND subj_id IS NOT NULL
), subsets (city_id, stu_id, items) AS (
    SELECT city_id, stu_id, [subj_id] FROM taken
    UNION ALL
    SELECT city_id, stu_id, list_append(items, subj_id)
    FROM subsets JOIN taken USING (city_id, stu_id) WHERE subj_id > items[-1]
), counted AS (
    SELECT items, count(*) AS students, (SELECT count(DISTINCT (city_id, stu_id)) FROM taken) AS n
    FROM subsets GROUP BY items
)
SELECT array_to_string(whole.items, ',') AS subjects, len(whole.items)::INT AS subject_count,
    whole.students, whole.students / whole.n AS support,
    whole.students / whole.n / product(part.students / part.n) AS lift
FROM counted AS whole
JOIN counted AS part ON len(part.items) = 1 AND list_contains(whole.items, part.items[1])
WHERE whole.students * 200 >= whole.n
GROUP BY whole.items, whole.students, whole.n
