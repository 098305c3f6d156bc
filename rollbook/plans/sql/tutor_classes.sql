-- The classes that each tutor assists.
SELECT * EXCLUDE (role) FROM (${staff_posts}) WHERE role = 'tutor'
