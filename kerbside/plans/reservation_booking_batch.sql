-- Booking requests admitted one by one in seq order under the API rule.
WITH RECURSIVE r AS (
  SELECT DISTINCT seq, event_time, vehicle_id, new_vehicle, slot_id, user_id, start_time, end_time, payment_method
  FROM api_requests WHERE lower(trim(kind)) = 'book'
),
plates AS (
  SELECT lower(rtrim(plate_number)) AS k, min(vehicle_id) AS found_id, arg_min_null(user_id, vehicle_id) AS found_user
  FROM vehicles GROUP BY 1
),
base AS (SELECT lower(trim(vehicle_type)) AS tk, arg_min(price_per_hour, rate_id) AS base_rate
         FROM rates WHERE vehicle_type IS NOT NULL GROUP BY 1),
q0 AS (
  SELECT r.*,
         CASE WHEN r.new_vehicle.plate_number IS NOT NULL AND r.new_vehicle.plate_number <> ''
              THEN lower(rtrim(r.new_vehicle.plate_number)) END AS plate_key,
         coalesce(r.slot_id IN (SELECT slot_id FROM parking_slots), false) AS slot_ok,
         coalesce(r.user_id IN (SELECT user_id FROM users), false) AS user_ok,
         coalesce(r.vehicle_id IN (SELECT vehicle_id FROM vehicles), false) AS vehicle_ok,
         EXISTS (SELECT 1 FROM reservations a WHERE lower(trim(a.status)) = 'active' AND a.slot_id = r.slot_id
                   AND r.start_time < a.end_time AND r.end_time > a.start_time AND r.end_time > r.start_time)
           AS stored_clash,
         r.payment_method IS NULL OR r.payment_method = ''
           OR lower(trim(r.payment_method)) IN ('cash', 'card', 'online', 'pending') AS method_ok
  FROM r
),
q AS (
  SELECT row_number() OVER (ORDER BY q0.seq) AS i, q0.*, p.found_id, p.found_user,
         CASE WHEN q0.plate_key IS NOT NULL AND p.found_id IS NULL THEN q0.plate_key END AS new_key,
         CASE WHEN q0.slot_id IS NULL OR q0.user_id IS NULL OR q0.start_time IS NULL OR q0.end_time IS NULL
                THEN 'missing field'
              WHEN NOT q0.slot_ok THEN 'unknown slot'
              WHEN NOT q0.user_ok THEN 'unknown user'
              WHEN q0.plate_key IS NOT NULL AND p.found_id IS NOT NULL AND p.found_user IS NOT NULL
                   AND p.found_user <> q0.user_id THEN 'plate registered to another user'
              WHEN q0.plate_key IS NULL AND NOT q0.vehicle_ok THEN 'unknown vehicle'
              WHEN q0.end_time <= q0.start_time THEN 'end not after start'
              WHEN q0.stored_clash THEN 'overlaps an active reservation'
              WHEN NOT q0.method_ok THEN 'invalid payment method' END AS static,
         coalesce(nullif(q0.new_vehicle.vehicle_type, ''), 'Car') AS new_type,
         (SELECT vehicle_type FROM vehicles v WHERE v.vehicle_id = coalesce(p.found_id, q0.vehicle_id)) AS stored_type
  FROM q0 LEFT JOIN plates p ON p.k = q0.plate_key
),
tops AS (SELECT (SELECT coalesce(max(vehicle_id), 0) FROM vehicles) AS tv,
                (SELECT coalesce(max(reservation_id), 0) FROM reservations) AS tr,
                (SELECT coalesce(max(payment_id), 0) FROM payments) AS tp),
st(i, iv, made, nres, nveh, seq, reason, vid, created, vtype) AS (
  SELECT 0::BIGINT, []::STRUCT(slot BIGINT, s TIMESTAMP, e TIMESTAMP)[],
         []::STRUCT(k VARCHAR, u BIGINT, v BIGINT, t VARCHAR)[], 0::BIGINT, 0::BIGINT,
         NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::BOOLEAN, NULL::VARCHAR
  UNION ALL
  SELECT x.i, CASE WHEN x.reason IS NULL THEN list_append(x.iv, {'slot': x.slot_id, 's': x.start_time, 'e': x.end_time})
                   ELSE x.iv END,
         CASE WHEN x.reason IS NULL AND x.creates
              THEN list_append(x.made, {'k': x.new_key, 'u': x.user_id, 'v': x.tv + x.nveh + 1, 't': x.new_type})
              ELSE x.made END,
         x.nres + CASE WHEN x.reason IS NULL THEN 1 ELSE 0 END,
         x.nveh + CASE WHEN x.reason IS NULL AND x.creates THEN 1 ELSE 0 END,
         x.seq, x.reason,
         CASE WHEN x.new_key IS NOT NULL THEN coalesce(x.made_v, x.tv + x.nveh + 1)
              ELSE coalesce(x.found_id, x.vehicle_id) END,
         x.reason IS NULL AND x.creates,
         CASE WHEN x.new_key IS NOT NULL THEN coalesce(x.made_t, x.new_type) ELSE x.stored_type END
  FROM (
    SELECT q.*, st.iv, st.made, st.nres, st.nveh, tops.tv,
           m.v AS made_v, m.t AS made_t, q.new_key IS NOT NULL AND m.k IS NULL AS creates,
           coalesce(q.static,
                    CASE WHEN len(list_filter(st.iv, lambda a: a.slot = q.slot_id AND a.s < q.end_time
                                                              AND a.e > q.start_time)) > 0
                         THEN 'overlaps an earlier booking'
                         WHEN m.k IS NOT NULL AND m.u <> q.user_id THEN 'plate registered to another user'
                    END) AS reason
    FROM st JOIN q ON q.i = st.i + 1 CROSS JOIN tops
    LEFT JOIN LATERAL (SELECT unnest(list_filter(st.made, lambda z: z.k = q.new_key)) AS z) mm ON true
    LEFT JOIN LATERAL (SELECT mm.z.k AS k, mm.z.u AS u, mm.z.v AS v, mm.z.t AS t) m ON true
  ) x
),
d AS (SELECT st.*, q.start_time, q.end_time, q.slot_id, q.payment_method, q.event_time
      FROM st JOIN q ON q.i = st.i),
acc AS (SELECT d.seq, (SELECT tr FROM tops) + row_number() OVER (ORDER BY d.seq) AS res_id,
               (SELECT tp FROM tops) + row_number() OVER (ORDER BY d.seq) AS pay_id,
               greatest(1, ceil(date_diff('microsecond', d.start_time, d.end_time) / 3600000000.0))::BIGINT AS hours,
               coalesce(base.base_rate, 100.00) AS rate
        FROM d LEFT JOIN base ON base.tk = lower(trim(d.vtype)) WHERE d.reason IS NULL)
SELECT d.seq, CASE WHEN d.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, d.reason AS reject_reason,
       acc.res_id::BIGINT AS reservation_id, CASE WHEN d.reason IS NULL THEN d.vid END AS vehicle_id,
       CASE WHEN d.reason IS NULL THEN d.created END AS vehicle_created,
       CASE WHEN d.reason IS NULL THEN d.slot_id END AS slot_id, acc.hours,
       CAST(acc.hours * acc.rate AS DECIMAL(18,2)) AS fee, acc.pay_id::BIGINT AS payment_id,
       CASE WHEN d.reason IS NULL THEN
         (CASE WHEN d.payment_method IS NOT NULL AND d.payment_method <> '' THEN 'Paid' ELSE 'Pending' END)
       END AS payment_status
FROM d LEFT JOIN acc ON acc.seq = d.seq
