-- Payments attributed via session, then booking, then fine.
WITH p AS (SELECT DISTINCT * FROM payments),
s AS (SELECT DISTINCT record_id, vehicle_id FROM parking_records),
sp AS (SELECT s.record_id, v.plate_number AS s_plate, u.name AS s_uname, u.user_id AS s_uid
       FROM s LEFT JOIN vehicles v ON v.vehicle_id = s.vehicle_id
              LEFT JOIN users u ON u.user_id = v.user_id),
rp AS (SELECT r.reservation_id, v.plate_number AS r_plate, u.name AS r_uname, u.user_id AS r_uid
       FROM reservations r LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
                           LEFT JOIN users u ON u.user_id = r.user_id),
fp AS (SELECT f.fine_id, v.plate_number AS f_plate, u.name AS f_uname, u.user_id AS f_uid
       FROM fines f LEFT JOIN vehicles v ON v.vehicle_id = f.vehicle_id
                    LEFT JOIN users u ON u.user_id = f.user_id)
SELECT p.payment_id, p.amount, p.payment_method, p.status, p.payment_time, p.record_id,
       p.reservation_id, p.fine_id, coalesce(s_plate, r_plate, f_plate) AS plate_number,
       coalesce(s_uname, r_uname, f_uname) AS user_name, coalesce(s_uid, r_uid, f_uid) AS user_id,
       CASE WHEN p.fine_id IS NOT NULL THEN 'Fine' WHEN p.reservation_id IS NOT NULL THEN 'Reservation'
            ELSE 'Parking' END AS payment_type
FROM p LEFT JOIN sp ON sp.record_id = p.record_id
       LEFT JOIN rp ON rp.reservation_id = p.reservation_id
       LEFT JOIN fp ON fp.fine_id = p.fine_id
