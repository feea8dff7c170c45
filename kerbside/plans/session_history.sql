-- Sessions with plate, type and slot number.
WITH s AS (SELECT DISTINCT * FROM parking_records)
SELECT s.record_id, s.vehicle_id, s.slot_id, s.entry_time, s.exit_time, s.fee,
       v.plate_number, v.vehicle_type, p.slot_number
FROM s LEFT JOIN vehicles v ON v.vehicle_id = s.vehicle_id
       LEFT JOIN parking_slots p ON p.slot_id = s.slot_id
