-- Per floor: slot counts by the status each slot has after streaming the slot event log.
WITH e AS (SELECT DISTINCT * FROM slot_events),
k AS (SELECT slot_id, event_time, seq, lower(trim(kind)) AS k FROM e
      WHERE lower(trim(kind)) IN ('entry', 'reserve', 'exit', 'cancel', 'complete')),
l AS (SELECT slot_id, k AS lk FROM (
        SELECT *, row_number() OVER (PARTITION BY slot_id ORDER BY event_time DESC, seq DESC) AS rn FROM k)
      WHERE rn = 1),
s AS (SELECT p.slot_id, p.floor_number,
             CASE WHEN l.lk IS NULL THEN p.status WHEN l.lk = 'entry' THEN 'Occupied'
                  WHEN l.lk = 'reserve' THEN 'Reserved' ELSE 'Available' END AS status
      FROM parking_slots p LEFT JOIN l ON l.slot_id = p.slot_id)
SELECT floor_number, count(*)::BIGINT AS total_slots,
       (count(*) FILTER (WHERE lower(trim(status)) = 'available'))::BIGINT AS available_slots,
       (count(*) FILTER (WHERE lower(trim(status)) = 'occupied'))::BIGINT AS occupied_slots,
       (count(*) FILTER (WHERE lower(trim(status)) = 'reserved'))::BIGINT AS reserved_slots
FROM s GROUP BY floor_number
