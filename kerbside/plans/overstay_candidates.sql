-- Open sessions that entered more than 24 hours before the latest entry time.
WITH s AS (SELECT DISTINCT * FROM parking_records WHERE exit_time IS NULL),
a AS (SELECT max(entry_time) AS g FROM parking_records)
SELECT s.record_id, s.vehicle_id, v.plate_number, s.slot_id, p.slot_number, s.entry_time,
       (date_diff('microsecond', s.entry_time, a.g) // 3600000000)::BIGINT AS hours_open
FROM s CROSS JOIN a LEFT JOIN vehicles v ON v.vehicle_id = s.vehicle_id
     LEFT JOIN parking_slots p ON p.slot_id = s.slot_id
WHERE s.entry_time < a.g - INTERVAL 24 HOUR
