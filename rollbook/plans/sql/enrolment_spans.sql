-- Each booking of an eligible class as a range of lesson numbers.
SELECT kind, city_id, stu_id, cla_id,
    total_cuc_cnt - reg_cuc_cnt + 1 AS cuc_start_no, total_cuc_cnt - ret_cuc_cnt + 1 AS cuc_end_no,
    venue_id, venue_name, subj_id, subj_name, class_type
FROM (${bookings_to_date}) JOIN (${started_classes}) USING (city_id, cla_id)
