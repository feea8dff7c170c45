-- Flat hourly charge of every closed session whose vehicle exists.
WITH s AS (
  SELECT DISTINCT * FROM parking_records WHERE exit_time IS NOT NULL
), base AS (
  SELECT lower(trim(vehicle_type)) AS tk, arg_min(price_per_hour, rate_id) AS base_rate
  FROM rates WHERE vehicle_type IS NOT NULL GROUP BY 1
), j AS (
  SELECT s.record_id, lower(trim(v.vehicle_type)) AS vehicle_type,
         greatest(1, ceil(date_diff('microsecond', s.entry_time, s.exit_time) / 3600000000.0))::BIGINT AS hours
  FROM s JOIN vehicles v USING (vehicle_id)
)
SELECT j.record_id, j.vehicle_type, j.hours,
       coalesce(base.base_rate, 100.00)::DECIMAL(8,2) AS rate,
       CAST(j.hours * coalesce(base.base_rate, 100.00) AS DECIMAL(18,2)) AS fee
FROM j LEFT JOIN base ON base.tk = j.vehicle_type
