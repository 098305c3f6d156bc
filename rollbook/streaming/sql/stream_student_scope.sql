-- Once the streams are exhausted, every membership has been announced once.
SELECT * FROM (${student_memberships})
