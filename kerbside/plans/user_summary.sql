-- Per user: vehicles, distinct sessions of them, and Paid total on those sessions.
WITH s AS (SELECT DISTINCT record_id, vehicle_id FROM parking_records),
p AS (SELECT DISTINCT * FROM payments),
pp AS (SELECT record_id, sum(amount) AS paid FROM p
       WHERE lower(trim(status)) = 'paid' AND record_id IS NOT NULL GROUP BY record_id),
pv AS (SELECT s.vehicle_id, count(*) AS n, sum(pp.paid) AS paid
       FROM s LEFT JOIN pp ON pp.record_id = s.record_id GROUP BY s.vehicle_id),
pu AS (SELECT v.user_id, count(*) AS vc, sum(pv.n) AS tp, sum(pv.paid) AS paid
       FROM vehicles v LEFT JOIN pv ON pv.vehicle_id = v.vehicle_id
       WHERE v.user_id IS NOT NULL GROUP BY v.user_id)
SELECT u.user_id, u.name, u.email, u.role, u.created_at,
       coalesce(pu.vc, 0)::BIGINT AS vehicle_count, coalesce(pu.tp, 0)::BIGINT AS total_parking,
       CAST(coalesce(pu.paid, 0) AS DECIMAL(18,2)) AS total_paid
FROM users u LEFT JOIN pu ON pu.user_id = u.user_id
