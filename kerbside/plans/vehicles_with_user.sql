-- Every vehicle with its account's name.
SELECT v.vehicle_id, v.plate_number, v.vehicle_type, v.owner_name, v.phone, v.user_id, u.name AS user_name
FROM vehicles v LEFT JOIN users u ON u.user_id = v.user_id
