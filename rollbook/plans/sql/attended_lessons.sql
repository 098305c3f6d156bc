-- Each span with each held lesson inside it, keeping the kind of booking and the lesson number.
SELECT kind, cuc_no, city_id, stu_id, cla_id, class_time, venue_id, venue_name, tea_id, subj_id,
    subj_name, class_type
FROM (${enrolment_spans}) JOIN (${held_lessons}) USING (city_id, cla_id)
WHERE cuc_no >= cuc_start_no AND (kind = 'paid' OR cuc_no <= cuc_end_no)
