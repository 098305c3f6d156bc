-- The orders placed by the end of the report day.
SELECT * FROM dw_regist WHERE left(reg_time, 10) <= '${as_of}'
