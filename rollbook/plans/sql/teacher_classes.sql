-- The classes that each teacher leads.
SELECT * EXCLUDE (role) FROM (${staff_posts}) WHERE role = 'teacher'
