-- The spans of students who withdrew.
SELECT * EXCLUDE (kind) RENAME (cla_id AS rc_cla_id) FROM (${enrolment_spans}) WHERE kind = 'refund'
