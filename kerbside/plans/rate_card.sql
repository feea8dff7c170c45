-- The rate card (order is checked separately).
SELECT rate_id, vehicle_type, price_per_hour FROM rates
