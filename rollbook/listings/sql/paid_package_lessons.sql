-- The held lessons that each number of lessons sold buys.
SELECT * EXCLUDE (kind, ret_cuc_cnt) FROM (${package_lessons}) WHERE kind = 'paid'
