-- Every lesson each student attended.
SELECT * EXCLUDE (kind, cuc_no) FROM (${attended_lessons})
