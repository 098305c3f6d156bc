-- The history table after a backfill of the default days.
SELECT * FROM (${student_snapshot@2015-12-31})
UNION ALL SELECT * FROM (${student_snapshot@2016-12-31})
UNION ALL SELECT * FROM (${student_snapshot@2017-12-31})
UNION ALL SELECT * FROM (${student_snapshot@2018-01-08})
