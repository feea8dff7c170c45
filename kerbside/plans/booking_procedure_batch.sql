-- Bookings of slots that are now Available: the first valid request per slot gets it.
WITH r AS (SELECT DISTINCT seq, event_time, vehicle_id, slot_id, user_id, start_time, end_time, payment_method
           FROM api_requests WHERE lower(trim(kind)) = 'book'),
j AS (SELECT r.*, lower(trim(v.vehicle_type)) AS tk,
             CASE WHEN r.payment_method IS NULL THEN 'Pending'
                  WHEN lower(trim(r.payment_method)) IN ('cash', 'card', 'online', 'pending')
                  THEN upper(trim(r.payment_method)[1]) || lower(trim(r.payment_method)[2:]) END AS method,
             CASE WHEN r.vehicle_id IS NULL OR r.slot_id IS NULL OR r.start_time IS NULL OR r.end_time IS NULL THEN 'missing field'
                  WHEN v.vehicle_id IS NULL THEN 'unknown vehicle' WHEN k.slot_id IS NULL THEN 'unknown slot'
                  WHEN r.user_id IS NOT NULL AND u.user_id IS NULL THEN 'unknown user'
                  WHEN r.end_time <= r.start_time THEN 'end not after start'
                  WHEN lower(trim(k.status)) IS DISTINCT FROM 'available' THEN 'slot not available'
                  WHEN method IS NULL THEN 'invalid payment method' END AS static
      FROM r LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id LEFT JOIN parking_slots k ON k.slot_id = r.slot_id
             LEFT JOIN users u ON u.user_id = r.user_id),
d AS (SELECT *, CASE WHEN static IS NOT NULL THEN static
                     WHEN row_number() OVER (PARTITION BY slot_id, static IS NULL ORDER BY seq) > 1
                     THEN 'slot not available' END AS why FROM j),
base AS (SELECT lower(trim(vehicle_type)) AS tk, arg_min(price_per_hour, rate_id) AS price FROM rates GROUP BY 1),
a AS (SELECT d.*, greatest(1, ceil(date_diff('minute', d.start_time, d.end_time) / 60))::BIGINT AS hours,
             coalesce(base.price, 100) AS rate, row_number() OVER (ORDER BY d.seq) AS k
      FROM d LEFT JOIN base ON base.tk = d.tk WHERE d.why IS NULL)
SELECT d.seq, CASE WHEN d.why IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, d.why AS reject_reason,
       ((SELECT coalesce(max(reservation_id), 0) FROM reservations) + a.k)::BIGINT AS reservation_id,
       a.vehicle_id, a.slot_id, a.user_id, a.hours, CAST(a.hours * a.rate AS DECIMAL(18,2)) AS fee,
       ((SELECT coalesce(max(payment_id), 0) FROM payments) + a.k)::BIGINT AS payment_id, a.method AS payment_method,
       CASE WHEN a.method = 'Pending' THEN 'Pending' WHEN a.method IS NOT NULL THEN 'Paid' END AS payment_status
FROM d LEFT JOIN a ON a.seq = d.seq
