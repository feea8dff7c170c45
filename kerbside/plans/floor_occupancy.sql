-- Per floor: slot counts by status and the percentage available, rounded half up.
WITH f AS (
  SELECT floor_number, count(*) AS t,
         count(*) FILTER (WHERE lower(trim(status)) = 'available') AS a,
         count(*) FILTER (WHERE lower(trim(status)) = 'occupied') AS o,
         count(*) FILTER (WHERE lower(trim(status)) = 'reserved') AS r
  FROM parking_slots GROUP BY floor_number
)
SELECT floor_number, t::BIGINT AS total_slots, a::BIGINT AS available_slots,
       o::BIGINT AS occupied_slots, r::BIGINT AS reserved_slots,
       CAST(((a * 10000 * 2 + t) // (2 * t))::DECIMAL(18,0) * 0.01 AS DECIMAL(5,2)) AS availability_pct
FROM f
