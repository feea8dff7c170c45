-- Slot deletions: refused while a session or booking refers to the slot.
WITH r AS (SELECT DISTINCT seq, slot_id FROM api_requests WHERE lower(trim(kind)) = 'delete_slot'),
f AS (SELECT r.seq, r.slot_id, coalesce(r.slot_id IN (SELECT slot_id FROM parking_slots), false) AS known,
             coalesce(r.slot_id IN (SELECT slot_id FROM parking_records WHERE slot_id IS NOT NULL) OR r.slot_id IN (SELECT slot_id FROM reservations WHERE slot_id IS NOT NULL), false) AS referenced FROM r),
g AS (SELECT *, row_number() OVER (PARTITION BY slot_id, known AND NOT referenced ORDER BY seq) AS rn FROM f)
SELECT seq, slot_id, CASE WHEN NOT known THEN 'ignored' WHEN referenced THEN 'rejected'
                        WHEN rn = 1 THEN 'accepted' ELSE 'ignored' END AS outcome
FROM g
