-- Registered types with no rate.
SELECT lower(trim(vehicle_type)) AS vehicle_type FROM vehicles
EXCEPT SELECT lower(trim(vehicle_type)) FROM rates
