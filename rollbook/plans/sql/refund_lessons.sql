-- Lessons attended before a withdrawal.
SELECT * EXCLUDE (kind, cuc_no) RENAME (cla_id AS rc_cla_id)
FROM (${attended_lessons}) WHERE kind = 'refund'
