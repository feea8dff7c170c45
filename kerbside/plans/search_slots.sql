-- Slots whose number contains '00-0001' (case-blind) and whose status is Available.
SELECT slot_id, slot_number, status, is_reserved, floor_number FROM parking_slots
WHERE instr(lower(slot_number), '00-0001') > 0 AND lower(trim(status)) = 'available'
