-- Entries under the procedure rule: named slots first, then the lowest free slots in arrival order.
WITH r AS (SELECT DISTINCT seq, event_time, vehicle_id, slot_id FROM api_requests WHERE lower(trim(kind)) = 'entry'),
f AS (SELECT r.*, coalesce(r.vehicle_id IN (SELECT vehicle_id FROM vehicles), false) AS vehicle_ok,
             coalesce(r.slot_id IN (SELECT slot_id FROM parking_slots), false) AS slot_known,
             coalesce(r.slot_id IN (SELECT slot_id FROM parking_slots WHERE lower(trim(status)) = 'available'), false)
               AS slot_free FROM r),
named AS (SELECT *, row_number() OVER (PARTITION BY slot_id, vehicle_ok AND slot_free ORDER BY seq) AS rn
          FROM f WHERE slot_id IS NOT NULL),
nd AS (SELECT seq, event_time, vehicle_id, slot_id,
              CASE WHEN NOT vehicle_ok THEN 'unknown vehicle' WHEN NOT slot_known THEN 'unknown slot'
                   WHEN NOT slot_free THEN 'slot not available' WHEN rn <> 1 THEN 'slot taken by an earlier request'
              END AS why FROM named),
free AS (SELECT slot_id, row_number() OVER (ORDER BY slot_id) AS k FROM parking_slots
         WHERE lower(trim(status)) = 'available' AND slot_id NOT IN (SELECT slot_id FROM nd WHERE why IS NULL)),
auto AS (SELECT seq, row_number() OVER (ORDER BY seq) AS k FROM f WHERE slot_id IS NULL AND vehicle_ok),
ad AS (SELECT f.seq, f.event_time, f.vehicle_id, free.slot_id,
              CASE WHEN NOT f.vehicle_ok THEN 'unknown vehicle' WHEN free.slot_id IS NULL THEN 'no free slot' END AS why
       FROM f LEFT JOIN auto ON auto.seq = f.seq LEFT JOIN free ON free.k = auto.k WHERE f.slot_id IS NULL),
d AS (SELECT * FROM nd UNION ALL SELECT * FROM ad),
top AS (SELECT coalesce(max(record_id), 0) AS m FROM parking_records),
a AS (SELECT d.seq, top.m + row_number() OVER (ORDER BY d.seq) AS new_id FROM d CROSS JOIN top WHERE d.why IS NULL)
SELECT d.seq, CASE WHEN d.why IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, d.why AS reject_reason,
       a.new_id::BIGINT AS record_id, CASE WHEN d.why IS NULL THEN d.vehicle_id END AS vehicle_id,
       CASE WHEN d.why IS NULL THEN d.slot_id END AS slot_id,
       CASE WHEN d.why IS NULL THEN d.event_time END AS entry_time
FROM d LEFT JOIN a ON a.seq = d.seq
