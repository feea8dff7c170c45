-- Fines attributed via the fined session, then the direct links.
WITH s AS (SELECT DISTINCT record_id, vehicle_id FROM parking_records),
sp AS (SELECT s.record_id, v.plate_number AS s_plate, u.name AS s_uname, u.user_id AS s_uid
       FROM s LEFT JOIN vehicles v ON v.vehicle_id = s.vehicle_id
              LEFT JOIN users u ON u.user_id = v.user_id),
j AS (SELECT f.*, sp.s_plate, sp.s_uname, sp.s_uid, dv.plate_number AS d_plate,
             du.name AS d_uname, du.user_id AS d_uid
      FROM fines f LEFT JOIN sp ON sp.record_id = f.record_id
           LEFT JOIN vehicles dv ON dv.vehicle_id = f.vehicle_id
           LEFT JOIN users du ON du.user_id = f.user_id)
SELECT fine_id, record_id, user_id AS direct_user_id, vehicle_id AS direct_vehicle_id, reason, amount,
       status, issued_at, coalesce(s_plate, d_plate) AS plate_number,
       coalesce(s_uname, d_uname) AS user_name, coalesce(s_uid, d_uid) AS user_id
FROM j
