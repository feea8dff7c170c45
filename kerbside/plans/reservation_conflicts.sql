-- Booking requests paired with the Active bookings they overlap on their slot.
WITH r AS (SELECT DISTINCT seq, slot_id, start_time, end_time FROM api_requests
           WHERE lower(trim(kind)) = 'book' AND slot_id IS NOT NULL
             AND start_time IS NOT NULL AND end_time IS NOT NULL)
SELECT r.seq, v.reservation_id, r.slot_id, r.start_time AS request_start, r.end_time AS request_end,
       v.start_time AS reservation_start, v.end_time AS reservation_end
FROM r JOIN reservations v ON v.slot_id = r.slot_id AND lower(trim(v.status)) = 'active'
      AND r.start_time < v.end_time AND r.end_time > v.start_time
