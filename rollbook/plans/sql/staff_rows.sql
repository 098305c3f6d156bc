-- Teachers and tutors under common column names.
SELECT 'teacher' AS role, * EXCLUDE (tea_real_name) FROM dw_teacher
UNION ALL BY NAME
SELECT 'tutor' AS role,
    * RENAME (tutor_id AS tea_id, tutor_real_name AS tea_name, is_freeze AS tea_state)
FROM dw_tutor
