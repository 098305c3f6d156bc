-- All paid enrolments and after-start refunds.
SELECT kind, city_id, stu_id, cla_id, booking_time FROM (${bookings})
