-- Storing the totals changes nothing.
SELECT * FROM (${class_totals})
