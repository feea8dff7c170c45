-- The ten vehicle ids with the most distinct sessions, and their share.
WITH s AS (SELECT DISTINCT record_id, vehicle_id FROM parking_records),
c AS (SELECT vehicle_id, count(*) AS n FROM s GROUP BY vehicle_id),
t AS (SELECT count(*) AS total FROM s)
SELECT c.vehicle_id, v.plate_number, c.n::BIGINT AS sessions, c.n / t.total::DOUBLE AS share
FROM c CROSS JOIN t LEFT JOIN vehicles v ON v.vehicle_id = c.vehicle_id
ORDER BY c.n DESC, c.vehicle_id LIMIT 10
