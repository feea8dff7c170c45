-- Types registered or priced.
SELECT lower(trim(vehicle_type)) AS vehicle_type FROM vehicles
UNION SELECT lower(trim(vehicle_type)) FROM rates
