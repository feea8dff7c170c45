-- Closed sessions whose stored fee differs from the flat charge under the current rate card.
WITH s AS (SELECT DISTINCT * FROM parking_records WHERE exit_time IS NOT NULL AND fee IS NOT NULL),
base AS (SELECT lower(trim(vehicle_type)) AS tk, arg_min(price_per_hour, rate_id) AS base_rate
         FROM rates WHERE vehicle_type IS NOT NULL GROUP BY 1),
j AS (SELECT s.record_id, lower(trim(v.vehicle_type)) AS vehicle_type, s.fee AS stored_fee,
             greatest(1, ceil(date_diff('microsecond', s.entry_time, s.exit_time) / 3600000000.0))::BIGINT AS hours
      FROM s JOIN vehicles v ON v.vehicle_id = s.vehicle_id),
f AS (SELECT j.*, coalesce(base.base_rate, 100.00)::DECIMAL(8,2) AS rate FROM j LEFT JOIN base ON base.tk = j.vehicle_type)
SELECT record_id, vehicle_type, hours, rate, stored_fee, CAST(hours * rate AS DECIMAL(18,2)) AS flat_fee,
       CAST(stored_fee - hours * rate AS DECIMAL(18,2)) AS difference
FROM f WHERE stored_fee <> hours * rate
