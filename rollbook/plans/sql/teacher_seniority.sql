-- The teachers' ranks among all staff.
SELECT * EXCLUDE (role) FROM (${staff_seniority}) WHERE role = 'teacher'
