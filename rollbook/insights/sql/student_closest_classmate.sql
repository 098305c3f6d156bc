-- Each student's classmates and the most frequent of them.
SELECT city_id, stu_id, count(*) AS classmates,
    first(other_id ORDER BY shared DESC, other_id) AS closest_id, max(shared) AS shared_classes
FROM (${shared_classrooms})
GROUP BY ALL
