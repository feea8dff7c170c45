-- Name and plate pairs, keeping unmatched users and vehicles.
SELECT u.user_id, u.name AS user_name, v.vehicle_id, v.plate_number
FROM users u FULL OUTER JOIN vehicles v ON u.user_id = v.user_id
