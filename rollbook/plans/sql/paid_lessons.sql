-- Lessons attended on a paid enrolment.
SELECT * EXCLUDE (kind, cuc_no) RENAME (cla_id AS cur_cla_id)
FROM (${attended_lessons}) WHERE kind = 'paid'
