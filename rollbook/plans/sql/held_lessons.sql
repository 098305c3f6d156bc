-- Timetable rows up to the report day.
SELECT *, cuc_date || ' ' || cuc_s_time AS class_time
FROM dw_curriculum WHERE cuc_date <= '${as_of}'
