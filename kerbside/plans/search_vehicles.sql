-- Vehicles whose plate or owner name contains 'ae', ignoring case.
SELECT vehicle_id, plate_number, vehicle_type, owner_name, phone, user_id FROM vehicles
WHERE instr(lower(plate_number), 'ae') > 0 OR coalesce(instr(lower(owner_name), 'ae') > 0, false)
