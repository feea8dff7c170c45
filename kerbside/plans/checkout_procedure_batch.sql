-- Check-outs at the time-of-day fee: the first valid request per open session closes it.
WITH r AS (SELECT DISTINCT seq, event_time, record_id, payment_method FROM api_requests WHERE lower(trim(kind)) = 'exit'),
s AS (SELECT DISTINCT record_id, vehicle_id, entry_time, exit_time FROM parking_records),
j AS (SELECT r.*, s.entry_time, lower(trim(v.vehicle_type)) AS tk,
             CASE WHEN r.payment_method IS NULL THEN 'Cash' WHEN lower(trim(r.payment_method)) IN ('cash', 'card', 'online')
                  THEN upper(trim(r.payment_method)[1]) || lower(trim(r.payment_method)[2:]) END AS method,
             CASE WHEN s.record_id IS NULL THEN 'unknown session' WHEN s.exit_time IS NOT NULL THEN 'session already closed'
                  WHEN v.vehicle_id IS NULL THEN 'unknown vehicle' WHEN method IS NULL THEN 'invalid payment method' END AS static
      FROM r LEFT JOIN s ON s.record_id = r.record_id LEFT JOIN vehicles v ON v.vehicle_id = s.vehicle_id),
d AS (SELECT *, CASE WHEN static IS NOT NULL THEN static
                     WHEN row_number() OVER (PARTITION BY record_id, static IS NULL ORDER BY seq) > 1
                     THEN 'closed by an earlier request' END AS why FROM j),
b AS (SELECT d.seq, p.price_per_hour AS price,
             row_number() OVER (PARTITION BY d.seq ORDER BY lower(trim(p.day_type)) = 'any', p.pricing_id) AS rn
      FROM d JOIN dynamic_pricing p ON lower(trim(p.vehicle_type)) = d.tk
       AND date_diff('second', date_trunc('day', d.entry_time), date_trunc('second', d.entry_time)) >= p.start_sec
       AND date_diff('second', date_trunc('day', d.entry_time), date_trunc('second', d.entry_time)) < p.end_sec
       AND lower(trim(p.day_type)) IN ('any', CASE WHEN isodow(d.entry_time) > 5 THEN 'weekend' ELSE 'weekday' END)),
base AS (SELECT lower(trim(vehicle_type)) AS tk, arg_min(price_per_hour, rate_id) AS price FROM rates GROUP BY 1),
a AS (SELECT d.*, greatest(1, date_diff('minute', d.entry_time, d.event_time))::BIGINT AS minutes,
             CASE WHEN b.price IS NOT NULL THEN 'band' WHEN base.price IS NOT NULL THEN 'base' ELSE 'default' END AS rate_source,
             CAST(coalesce(b.price, base.price, 100) AS DECIMAL(8,2)) AS rate,
             (SELECT coalesce(max(payment_id), 0) FROM payments) + row_number() OVER (ORDER BY d.seq) AS new_id
      FROM d LEFT JOIN b ON b.seq = d.seq AND b.rn = 1 LEFT JOIN base ON base.tk = d.tk WHERE d.why IS NULL)
SELECT d.seq, CASE WHEN d.why IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, d.why AS reject_reason,
       a.record_id, a.event_time AS exit_time, a.minutes, a.rate_source, a.rate,
       -- Hours cut to six decimals, times the rate in cents, rounded half up.
       CAST(((a.minutes * 1000000 // 60) * CAST(a.rate * 100 AS BIGINT) + 500000) // 1000000 / 100 AS DECIMAL(18,2)) AS fee,
       a.new_id::BIGINT AS payment_id, a.method AS payment_method
FROM d LEFT JOIN a ON a.seq = d.seq
