-- Open sessions of known vehicles and slots with optional account details.
WITH s AS (SELECT DISTINCT * FROM parking_records WHERE exit_time IS NULL)
SELECT s.record_id, s.entry_time, s.vehicle_id, v.plate_number, v.vehicle_type, v.owner_name,
       p.slot_number, p.floor_number, u.name AS user_name, u.email AS user_email
FROM s JOIN vehicles v ON v.vehicle_id = s.vehicle_id
       JOIN parking_slots p ON p.slot_id = s.slot_id
       LEFT JOIN users u ON u.user_id = v.user_id
