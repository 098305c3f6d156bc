-- The spans of paid enrolments.
SELECT * EXCLUDE (kind, cuc_end_no) RENAME (cla_id AS cur_cla_id)
FROM (${enrolment_spans}) WHERE kind = 'paid'
