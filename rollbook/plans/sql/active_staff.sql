-- Staff rows that are active on the report day.
SELECT * FROM (${staff_rows}) WHERE tea_state = '0' AND left(create_time, 10) <= '${as_of}'
