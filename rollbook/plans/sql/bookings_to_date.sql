-- The bookings made by the end of the report day.
SELECT * FROM (${bookings}) WHERE left(booking_time, 10) <= '${as_of}'
