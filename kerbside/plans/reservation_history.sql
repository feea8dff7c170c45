-- Bookings with plate, type, slot number and booker.
SELECT r.reservation_id, r.vehicle_id, r.slot_id, r.user_id, r.start_time, r.end_time, r.status,
       v.plate_number, v.vehicle_type, p.slot_number, u.name AS user_name
FROM reservations r LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
     LEFT JOIN parking_slots p ON p.slot_id = r.slot_id
     LEFT JOIN users u ON u.user_id = r.user_id
