-- All slots (order is checked separately).
SELECT slot_id, slot_number, status, is_reserved, floor_number FROM parking_slots
