-- Every student's place by lessons in the whole school.
SELECT city_id, stu_id, stu_curriculum_amounts AS lessons,
    row_number() OVER (ORDER BY lessons DESC, city_id, stu_id) AS overall_rank,
    rank() OVER (ORDER BY lessons DESC) AS shared_rank,
    (rank() OVER (ORDER BY lessons) - 1) / count(*) OVER () AS share_below
FROM (${student_totals}) WHERE stu_id IS NOT NULL
