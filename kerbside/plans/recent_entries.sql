-- The five newest sessions with plate and slot number.
WITH s AS (SELECT DISTINCT * FROM parking_records)
SELECT s.record_id, v.plate_number, p.slot_number, s.entry_time, s.fee
FROM s LEFT JOIN vehicles v ON v.vehicle_id = s.vehicle_id
       LEFT JOIN parking_slots p ON p.slot_id = s.slot_id
ORDER BY s.entry_time DESC, s.record_id DESC LIMIT 5
