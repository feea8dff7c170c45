-- One row of headline figures.
SELECT
  (SELECT count(*) FROM parking_slots WHERE lower(trim(status)) = 'available')::BIGINT AS available_slots,
  (SELECT count(*) FROM parking_slots WHERE lower(trim(status)) = 'occupied')::BIGINT AS occupied_slots,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2))
     FROM (SELECT DISTINCT * FROM payments) p WHERE lower(trim(status)) = 'paid') AS paid_revenue,
  (SELECT count(*) FROM vehicles)::BIGINT AS registered_vehicles
