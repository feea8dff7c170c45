-- Pairs of Active bookings on one slot whose intervals overlap.
WITH a AS (SELECT * FROM reservations WHERE lower(trim(status)) = 'active')
SELECT x.reservation_id AS reservation_a, y.reservation_id AS reservation_b, x.slot_id,
       greatest(x.start_time, y.start_time) AS overlap_start, least(x.end_time, y.end_time) AS overlap_end
FROM a x JOIN a y ON x.slot_id = y.slot_id AND x.reservation_id < y.reservation_id
 AND x.start_time < y.end_time AND y.start_time < x.end_time
