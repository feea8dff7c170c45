-- Accounts with one email and vehicles with one plate: the lowest id stays, the others are dropped.
WITH u AS (SELECT 'users' AS table_name, user_id AS dropped_id, min(user_id) OVER (PARTITION BY lower(rtrim(email))) AS kept_id
           FROM users WHERE rtrim(email) <> ''),
v AS (SELECT 'vehicles', vehicle_id, min(vehicle_id) OVER (PARTITION BY lower(rtrim(plate_number)))
      FROM vehicles WHERE rtrim(plate_number) <> ''),
refs AS (SELECT 'users' AS table_name, user_id AS id FROM (SELECT DISTINCT * FROM vehicles)
         UNION ALL SELECT 'users', user_id FROM (SELECT DISTINCT * FROM reservations)
         UNION ALL SELECT 'users', user_id FROM (SELECT DISTINCT * FROM fines)
         UNION ALL SELECT 'vehicles', vehicle_id FROM (SELECT DISTINCT * FROM parking_records)
         UNION ALL SELECT 'vehicles', vehicle_id FROM (SELECT DISTINCT * FROM reservations)
         UNION ALL SELECT 'vehicles', vehicle_id FROM (SELECT DISTINCT * FROM fines)),
n AS (SELECT table_name, id, count(*) AS n FROM refs GROUP BY ALL)
SELECT d.table_name, dropped_id, kept_id, coalesce(n.n, 0) AS references_moved
FROM (SELECT * FROM u UNION ALL SELECT * FROM v) d LEFT JOIN n ON n.table_name = d.table_name AND n.id = d.dropped_id
WHERE dropped_id > kept_id
