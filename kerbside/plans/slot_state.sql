-- Every slot's status set by its latest known event (event time, then seq).
WITH e AS (SELECT DISTINCT * FROM slot_events),
k AS (SELECT slot_id, event_time, seq, lower(trim(kind)) AS k FROM e
      WHERE lower(trim(kind)) IN ('entry', 'reserve', 'exit', 'cancel', 'complete')),
l AS (SELECT slot_id, k AS lk FROM (
        SELECT *, row_number() OVER (PARTITION BY slot_id ORDER BY event_time DESC, seq DESC) AS rn FROM k)
      WHERE rn = 1)
SELECT s.slot_id,
       CASE WHEN l.lk IS NULL THEN s.status WHEN l.lk = 'entry' THEN 'Occupied'
            WHEN l.lk = 'reserve' THEN 'Reserved' ELSE 'Available' END AS status,
       CASE WHEN l.lk IS NULL THEN s.is_reserved ELSE l.lk = 'reserve' END AS is_reserved
FROM parking_slots s LEFT JOIN l ON l.slot_id = s.slot_id
