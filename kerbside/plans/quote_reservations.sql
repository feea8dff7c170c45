-- Booking quote: whole hours, at least one, at the base rate (a missing vehicle is a Car).
WITH base AS (
  SELECT lower(trim(vehicle_type)) AS tk, arg_min(price_per_hour, rate_id) AS base_rate
  FROM rates WHERE vehicle_type IS NOT NULL GROUP BY 1
), r AS (
  SELECT r.reservation_id,
         greatest(1, ceil(date_diff('microsecond', r.start_time, r.end_time) / 3600000000.0))::BIGINT AS hours,
         coalesce(lower(trim(v.vehicle_type)), 'car') AS tk
  FROM reservations r LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
)
SELECT r.reservation_id, r.hours, coalesce(base.base_rate, 100.00)::DECIMAL(8,2) AS rate,
       CAST(r.hours * coalesce(base.base_rate, 100.00) AS DECIMAL(18,2)) AS fee
FROM r LEFT JOIN base ON base.tk = r.tk
