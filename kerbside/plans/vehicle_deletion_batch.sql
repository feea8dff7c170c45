-- Vehicle deletions: refused while a session, booking or fine refers to the vehicle.
WITH r AS (SELECT DISTINCT seq, vehicle_id FROM api_requests WHERE lower(trim(kind)) = 'delete_vehicle'),
f AS (SELECT r.seq, r.vehicle_id, coalesce(r.vehicle_id IN (SELECT vehicle_id FROM vehicles), false) AS known,
             coalesce(r.vehicle_id IN (SELECT vehicle_id FROM parking_records WHERE vehicle_id IS NOT NULL) OR r.vehicle_id IN (SELECT vehicle_id FROM reservations WHERE vehicle_id IS NOT NULL) OR r.vehicle_id IN (SELECT vehicle_id FROM fines WHERE vehicle_id IS NOT NULL), false) AS referenced FROM r),
g AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id, known AND NOT referenced ORDER BY seq) AS rn FROM f)
SELECT seq, vehicle_id, CASE WHEN NOT known THEN 'ignored' WHEN referenced THEN 'rejected'
                        WHEN rn = 1 THEN 'accepted' ELSE 'ignored' END AS outcome
FROM g
