-- The classes that each teacher leads and each tutor assists.
SELECT * EXCLUDE (role) FROM (${staff_posts})
