-- Vehicles whose plate starts with 'AE', ignoring case.
SELECT vehicle_id, plate_number, vehicle_type, owner_name, phone, user_id FROM vehicles
WHERE starts_with(lower(plate_number), 'ae')
