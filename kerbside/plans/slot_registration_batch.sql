-- Slot registrations: a new slot number, floor 1 when missing or zero, Available.
WITH r AS (SELECT DISTINCT seq, event_time, slot_number, floor_number FROM api_requests WHERE lower(trim(kind)) = 'add_slot'),
s AS (SELECT r.*, CASE WHEN slot_number IS NULL OR slot_number = '' THEN 'missing slot number' WHEN length(slot_number) > 10 THEN 'slot number too long' END AS static,
             coalesce(lower(rtrim(slot_number)) IN (SELECT lower(rtrim(slot_number)) FROM parking_slots), false) AS taken
      FROM r),
v AS (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(slot_number)), static IS NULL AND NOT taken
                                   ORDER BY seq) AS rn FROM s),
d AS (SELECT *, coalesce(static, CASE WHEN taken OR rn <> 1 THEN 'slot number already registered' END) AS why FROM v),
top AS (SELECT coalesce(max(slot_id), 0) AS m FROM parking_slots),
a AS (SELECT d.seq, top.m + row_number() OVER (ORDER BY d.seq) AS new_id FROM d CROSS JOIN top WHERE d.why IS NULL)
SELECT d.seq, CASE WHEN d.why IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, d.why AS reject_reason,
       a.new_id::BIGINT AS slot_id, CASE WHEN d.why IS NULL THEN d.slot_number END AS slot_number, CASE WHEN d.why IS NULL THEN (CASE WHEN d.floor_number IS NULL OR d.floor_number = 0 THEN 1 ELSE d.floor_number END) END AS floor_number, CASE WHEN d.why IS NULL THEN 'Available' END AS status, CASE WHEN d.why IS NULL THEN false END AS is_reserved
FROM d LEFT JOIN a ON a.seq = d.seq
