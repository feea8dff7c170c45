-- Active bookings ended by the latest entry time with no entry of the booked vehicle on the slot during them.
WITH a AS (SELECT max(entry_time) AS g FROM parking_records)
SELECT r.reservation_id, r.vehicle_id, r.slot_id, r.user_id, r.start_time, r.end_time
FROM reservations r CROSS JOIN a
WHERE lower(trim(r.status)) = 'active' AND r.end_time > r.start_time AND r.end_time <= a.g
  AND NOT EXISTS (SELECT 1 FROM parking_records s
                  WHERE s.vehicle_id = r.vehicle_id AND s.slot_id = r.slot_id
                    AND s.entry_time >= r.start_time AND s.entry_time < r.end_time)
