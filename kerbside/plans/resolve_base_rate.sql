-- Each vehicle's base hourly price, or 100.00 when its type has no rate.
WITH base AS (
  SELECT lower(trim(vehicle_type)) AS tk, arg_min(price_per_hour, rate_id) AS base_rate
  FROM rates WHERE vehicle_type IS NOT NULL GROUP BY 1
)
SELECT v.vehicle_id, lower(trim(v.vehicle_type)) AS vehicle_type,
       base.base_rate IS NOT NULL AS has_rate,
       coalesce(base.base_rate, 100.00)::DECIMAL(8,2) AS rate
FROM vehicles v LEFT JOIN base ON base.tk = lower(trim(v.vehicle_type))
