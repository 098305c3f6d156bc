-- Each active staff row with each rank that its id holds.
SELECT city_id, tea_id, role, tea_city_rank
FROM (${active_staff}) JOIN (${hiring_order}) USING (city_id, tea_id)
