-- Booking requests admitted in seq order as they arrive: no double booking, nothing starting a day before the latest request.
WITH RECURSIVE q AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, *
  FROM (SELECT DISTINCT seq, event_time, slot_id, start_time, end_time FROM api_requests
        WHERE lower(trim(kind)) = 'book')
),
held AS (SELECT slot_id, start_time, end_time FROM reservations WHERE lower(trim(status)) = 'active'),
st(i, iv, latest, seq, ok) AS (
  SELECT 0::BIGINT, []::STRUCT(slot BIGINT, s TIMESTAMP, e TIMESTAMP)[], NULL::TIMESTAMP, NULL::BIGINT,
         NULL::BOOLEAN
  UNION ALL
  SELECT x.i, CASE WHEN x.ok THEN list_append(x.iv, {'slot': x.slot_id, 's': x.start_time, 'e': x.end_time})
                   ELSE x.iv END,
         greatest(x.latest, x.event_time), x.seq, x.ok
  FROM (
    SELECT q.*, st.iv, st.latest,
           coalesce(q.slot_id IS NOT NULL AND q.start_time IS NOT NULL AND q.end_time IS NOT NULL
                    AND q.end_time > q.start_time
                    AND (st.latest IS NULL OR q.start_time >= st.latest - INTERVAL 1 DAY)
                    AND NOT EXISTS (SELECT 1 FROM held h WHERE h.slot_id = q.slot_id
                                      AND q.start_time < h.end_time AND q.end_time > h.start_time)
                    AND len(list_filter(st.iv, lambda a: a.slot = q.slot_id AND a.s < q.end_time
                                                          AND a.e > q.start_time)) = 0, false) AS ok
    FROM st JOIN q ON q.i = st.i + 1
  ) x
)
SELECT q.seq, q.slot_id, q.start_time, q.end_time, st.ok AS accepted
FROM st JOIN q ON q.i = st.i
