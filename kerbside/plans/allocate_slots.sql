-- The k-th entry request without a slot gets the k-th lowest Available slot id.
WITH a AS (SELECT seq, row_number() OVER (ORDER BY seq) AS k FROM (
             SELECT DISTINCT seq FROM api_requests WHERE lower(trim(kind)) = 'entry' AND slot_id IS NULL)),
f AS (SELECT slot_id, row_number() OVER (ORDER BY slot_id) AS k FROM parking_slots
      WHERE lower(trim(status)) = 'available')
SELECT a.seq, f.slot_id FROM a LEFT JOIN f ON f.k = a.k
