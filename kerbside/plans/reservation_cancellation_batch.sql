-- Cancellations: known bookings become Cancelled; the first request sees the stored status.
WITH r AS (SELECT DISTINCT seq, reservation_id FROM api_requests WHERE lower(trim(kind)) = 'cancel'),
j AS (SELECT r.seq, r.reservation_id, v.status, v.slot_id, v.reservation_id IS NOT NULL AS known
      FROM r LEFT JOIN reservations v ON v.reservation_id = r.reservation_id),
k AS (SELECT *, row_number() OVER (PARTITION BY reservation_id, known ORDER BY seq) AS rn FROM j)
SELECT seq, CASE WHEN known THEN 'accepted' ELSE 'ignored' END AS outcome, reservation_id,
       CASE WHEN known THEN (CASE WHEN rn = 1 THEN status ELSE 'Cancelled' END) END AS previous_status,
       CASE WHEN known THEN slot_id END AS slot_id
FROM k
