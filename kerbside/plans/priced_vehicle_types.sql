-- Types both registered and priced.
SELECT lower(trim(vehicle_type)) AS vehicle_type FROM vehicles
INTERSECT SELECT lower(trim(vehicle_type)) FROM rates
