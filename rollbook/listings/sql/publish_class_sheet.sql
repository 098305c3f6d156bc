-- Publishing the sheet changes nothing.
SELECT * FROM (${class_sheet})
