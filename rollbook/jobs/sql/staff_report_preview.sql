-- The first hundred rows of the staff report.
SELECT * FROM (${staff_report}) ORDER BY ALL NULLS FIRST LIMIT 100
