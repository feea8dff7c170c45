-- Closed sessions with a positive stored fee and no Paid payment carrying their record id.
WITH s AS (SELECT DISTINCT * FROM parking_records WHERE exit_time IS NOT NULL AND fee > 0),
p AS (SELECT DISTINCT record_id FROM payments WHERE lower(trim(status)) = 'paid' AND record_id IS NOT NULL)
SELECT s.record_id, s.vehicle_id, s.slot_id, s.entry_time, s.exit_time, s.fee
FROM s WHERE s.record_id NOT IN (SELECT record_id FROM p)
