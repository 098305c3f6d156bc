-- Student rows that are active on the report day.
SELECT * FROM dw_student WHERE is_del = '0' AND left(create_time, 10) <= '${as_of}'
