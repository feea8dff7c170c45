-- Vehicle registrations: a new plate, type Car by default, empty texts as nulls.
WITH r AS (SELECT DISTINCT seq, event_time, plate_number, vehicle_type, owner_name, phone, user_id FROM api_requests WHERE lower(trim(kind)) = 'add_vehicle'),
s AS (SELECT r.*, CASE WHEN plate_number IS NULL OR plate_number = '' THEN 'missing plate' WHEN length(plate_number) > 15 THEN 'plate too long' WHEN length((CASE WHEN vehicle_type IS NULL OR vehicle_type = '' THEN 'Car' ELSE vehicle_type END)) > 20 THEN 'type too long' WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) THEN 'unknown user' END AS static,
             coalesce(lower(rtrim(plate_number)) IN (SELECT lower(rtrim(plate_number)) FROM vehicles), false) AS taken
      FROM r),
v AS (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(plate_number)), static IS NULL AND NOT taken
                                   ORDER BY seq) AS rn FROM s),
d AS (SELECT *, coalesce(static, CASE WHEN taken OR rn <> 1 THEN 'plate already registered' END) AS why FROM v),
top AS (SELECT coalesce(max(vehicle_id), 0) AS m FROM vehicles),
a AS (SELECT d.seq, top.m + row_number() OVER (ORDER BY d.seq) AS new_id FROM d CROSS JOIN top WHERE d.why IS NULL)
SELECT d.seq, CASE WHEN d.why IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, d.why AS reject_reason,
       a.new_id::BIGINT AS vehicle_id, CASE WHEN d.why IS NULL THEN d.plate_number END AS plate_number, CASE WHEN d.why IS NULL THEN (CASE WHEN d.vehicle_type IS NULL OR d.vehicle_type = '' THEN 'Car' ELSE d.vehicle_type END) END AS vehicle_type, CASE WHEN d.why IS NULL THEN nullif(d.owner_name, '') END AS owner_name, CASE WHEN d.why IS NULL THEN nullif(d.phone, '') END AS phone, CASE WHEN d.why IS NULL THEN d.user_id END AS user_id
FROM d LEFT JOIN a ON a.seq = d.seq
