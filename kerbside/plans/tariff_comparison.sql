-- Time-of-day against flat billing of closed sessions, per vehicle type.
WITH s AS (SELECT DISTINCT * FROM parking_records WHERE exit_time IS NOT NULL),
v AS (SELECT vehicle_id, lower(trim(vehicle_type)) AS vt FROM vehicles),
base AS (SELECT lower(trim(vehicle_type)) AS tk, arg_min(price_per_hour, rate_id) AS base_rate
         FROM rates WHERE vehicle_type IS NOT NULL GROUP BY 1),
j AS (SELECT s.record_id, v.vt, s.entry_time, s.exit_time,
             hour(s.entry_time) * 3600 + minute(s.entry_time) * 60 + second(s.entry_time) AS sec,
             CASE WHEN dayofweek(s.entry_time) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS dt
      FROM s JOIN v USING (vehicle_id)),
band AS (SELECT j.record_id, p.price_per_hour,
                row_number() OVER (PARTITION BY j.record_id
                                   ORDER BY CASE WHEN lower(trim(p.day_type)) = 'any' THEN 1 ELSE 0 END,
                                            p.pricing_id) AS rn
         FROM j JOIN dynamic_pricing p
           ON lower(trim(p.vehicle_type)) = j.vt AND p.start_sec <= j.sec AND j.sec < p.end_sec
          AND lower(trim(p.day_type)) IN (j.dt, 'any')),
fees AS (SELECT j.vt AS vehicle_type,
                CAST((((greatest(1, date_diff('minute', j.entry_time, j.exit_time))::HUGEINT * 1000000 // 60)
                       * (coalesce(b.price_per_hour, base.base_rate, 100.00) * 100)::HUGEINT + 500000) // 1000000)
                     ::DECIMAL(18,0) * 0.01 AS DECIMAL(18,2)) AS dyn,
                CAST(greatest(1, ceil(date_diff('microsecond', j.entry_time, j.exit_time) / 3600000000.0))
                     * coalesce(base.base_rate, 100.00) AS DECIMAL(18,2)) AS flat
         FROM j LEFT JOIN band b ON b.record_id = j.record_id AND b.rn = 1
                LEFT JOIN base ON base.tk = j.vt)
SELECT vehicle_type, count(*)::BIGINT AS sessions, CAST(sum(dyn) AS DECIMAL(18,2)) AS dynamic_total,
       CAST(sum(flat) AS DECIMAL(18,2)) AS flat_total,
       (count(*) FILTER (WHERE dyn > flat))::BIGINT AS dynamic_higher,
       (count(*) FILTER (WHERE dyn < flat))::BIGINT AS flat_higher,
       (count(*) FILTER (WHERE dyn = flat))::BIGINT AS equal
FROM fees GROUP BY vehicle_type
