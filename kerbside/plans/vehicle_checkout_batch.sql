-- Check-outs: the first valid request per open session closes it at the flat fee with a Paid payment.
WITH r AS (SELECT DISTINCT seq, event_time, record_id, payment_method FROM api_requests
           WHERE lower(trim(kind)) = 'exit'),
s AS (SELECT DISTINCT record_id, vehicle_id, entry_time, exit_time FROM parking_records),
base AS (SELECT lower(trim(vehicle_type)) AS tk, arg_min(price_per_hour, rate_id) AS base_rate
         FROM rates WHERE vehicle_type IS NOT NULL GROUP BY 1),
v AS (SELECT vehicles.vehicle_id, base.base_rate FROM vehicles
      LEFT JOIN base ON base.tk = lower(trim(vehicles.vehicle_type))),
j AS (SELECT r.seq, r.event_time, r.record_id, s.entry_time, s.record_id IS NOT NULL AS known, s.exit_time,
             v.vehicle_id IS NOT NULL AS vehicle_ok, v.base_rate,
             CASE WHEN r.payment_method IS NULL OR r.payment_method = '' THEN 'Cash'
                  ELSE CASE lower(trim(r.payment_method)) WHEN 'cash' THEN 'Cash' WHEN 'card' THEN 'Card' WHEN 'online' THEN 'Online' WHEN 'pending' THEN 'Pending' END END AS method
      FROM r LEFT JOIN s ON s.record_id = r.record_id LEFT JOIN v ON v.vehicle_id = s.vehicle_id),
st AS (SELECT *, CASE WHEN NOT known THEN 'unknown session' WHEN exit_time IS NOT NULL THEN 'session already closed'
                      WHEN NOT vehicle_ok THEN 'unknown vehicle' WHEN method IS NULL THEN 'invalid payment method'
                 END AS static FROM j),
k AS (SELECT *, row_number() OVER (PARTITION BY record_id, static IS NULL ORDER BY seq) AS rn FROM st),
d AS (SELECT *, coalesce(static, CASE WHEN rn <> 1 THEN 'closed by an earlier request' END) AS why FROM k),
top AS (SELECT coalesce(max(payment_id), 0) AS m FROM payments),
a AS (SELECT d.seq, top.m + row_number() OVER (ORDER BY d.seq) AS new_id,
             greatest(1, ceil(date_diff('microsecond', d.entry_time, d.event_time) / 3600000000.0))::BIGINT AS hours,
             coalesce(d.base_rate, 100.00)::DECIMAL(8,2) AS rate
      FROM d CROSS JOIN top WHERE d.why IS NULL)
SELECT d.seq, CASE WHEN d.why IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, d.why AS reject_reason,
       CASE WHEN d.why IS NULL THEN d.record_id END AS record_id,
       CASE WHEN d.why IS NULL THEN d.event_time END AS exit_time, a.hours, a.rate,
       CAST(a.hours * a.rate AS DECIMAL(18,2)) AS fee, a.new_id::BIGINT AS payment_id,
       CASE WHEN d.why IS NULL THEN d.method END AS payment_method
FROM d LEFT JOIN a ON a.seq = d.seq
