-- Time-of-day charge of every closed session whose vehicle exists.
WITH s AS (
  SELECT DISTINCT * FROM parking_records WHERE exit_time IS NOT NULL
), v AS (
  SELECT vehicle_id, lower(trim(vehicle_type)) AS vt FROM vehicles
), base AS (
  SELECT lower(trim(vehicle_type)) AS tk, arg_min(price_per_hour, rate_id) AS base_rate
  FROM rates WHERE vehicle_type IS NOT NULL GROUP BY 1
), j AS (
  SELECT s.record_id, v.vt, s.entry_time, s.exit_time,
         hour(s.entry_time) * 3600 + minute(s.entry_time) * 60 + second(s.entry_time) AS sec,
         CASE WHEN dayofweek(s.entry_time) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS dt
  FROM s JOIN v USING (vehicle_id)
), band AS (
  SELECT j.record_id, p.pricing_id, p.price_per_hour,
         row_number() OVER (PARTITION BY j.record_id
                            ORDER BY CASE WHEN lower(trim(p.day_type)) = 'any' THEN 1 ELSE 0 END,
                                     p.pricing_id) AS rn
  FROM j JOIN dynamic_pricing p
    ON lower(trim(p.vehicle_type)) = j.vt AND p.start_sec <= j.sec AND j.sec < p.end_sec
   AND lower(trim(p.day_type)) IN (j.dt, 'any')
), priced AS (
  SELECT j.record_id, j.vt AS vehicle_type,
         greatest(1, date_diff('minute', j.entry_time, j.exit_time))::BIGINT AS minutes,
         CASE WHEN b.pricing_id IS NOT NULL THEN 'band'
              WHEN base.base_rate IS NOT NULL THEN 'base' ELSE 'default' END AS rate_source,
         b.pricing_id::BIGINT AS pricing_id,
         coalesce(b.price_per_hour, base.base_rate, 100.00)::DECIMAL(8,2) AS rate
  FROM j LEFT JOIN band b ON b.record_id = j.record_id AND b.rn = 1
         LEFT JOIN base ON base.tk = j.vt
)
SELECT record_id, vehicle_type, minutes, rate_source, pricing_id, rate,
       CAST((((minutes::HUGEINT * 1000000 // 60) * (rate * 100)::HUGEINT + 500000) // 1000000)::DECIMAL(18,0)
            * 0.01 AS DECIMAL(18,2)) AS fee
FROM priced
