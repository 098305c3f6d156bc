-- The number of rows in the staff report.
SELECT count(*) AS published_rows FROM (${staff_report})
