-- Every (table, row id, check) that breaks a declared column constraint.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, user_id AS row_id, 'user_id:not_null' AS check_name FROM users WHERE user_id IS NULL
  UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'name:not_null' AS check_name FROM users WHERE name IS NULL
  UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'email:not_null' AS check_name FROM users WHERE email IS NULL
  UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'password_hash:not_null' AS check_name FROM users WHERE password_hash IS NULL
  UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'role:not_null' AS check_name FROM users WHERE role IS NULL
  UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'created_at:not_null' AS check_name FROM users WHERE created_at IS NULL
  UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'name:length' AS check_name FROM users WHERE length(name) > 50
  UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'email:length' AS check_name FROM users WHERE length(email) > 100
  UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'password_hash:length' AS check_name FROM users WHERE length(password_hash) > 64
  UNION ALL SELECT 'users' AS table_name, user_id AS row_id, 'role:domain' AS check_name FROM users WHERE lower(trim(role)) NOT IN ('admin', 'user')
  UNION ALL SELECT 'vehicles' AS table_name, vehicle_id AS row_id, 'vehicle_id:not_null' AS check_name FROM vehicles WHERE vehicle_id IS NULL
  UNION ALL SELECT 'vehicles' AS table_name, vehicle_id AS row_id, 'plate_number:not_null' AS check_name FROM vehicles WHERE plate_number IS NULL
  UNION ALL SELECT 'vehicles' AS table_name, vehicle_id AS row_id, 'vehicle_type:not_null' AS check_name FROM vehicles WHERE vehicle_type IS NULL
  UNION ALL SELECT 'vehicles' AS table_name, vehicle_id AS row_id, 'plate_number:length' AS check_name FROM vehicles WHERE length(plate_number) > 15
  UNION ALL SELECT 'vehicles' AS table_name, vehicle_id AS row_id, 'vehicle_type:length' AS check_name FROM vehicles WHERE length(vehicle_type) > 20
  UNION ALL SELECT 'vehicles' AS table_name, vehicle_id AS row_id, 'owner_name:length' AS check_name FROM vehicles WHERE length(owner_name) > 50
  UNION ALL SELECT 'vehicles' AS table_name, vehicle_id AS row_id, 'phone:length' AS check_name FROM vehicles WHERE length(phone) > 15
  UNION ALL SELECT 'parking_slots' AS table_name, slot_id AS row_id, 'slot_id:not_null' AS check_name FROM parking_slots WHERE slot_id IS NULL
  UNION ALL SELECT 'parking_slots' AS table_name, slot_id AS row_id, 'slot_number:not_null' AS check_name FROM parking_slots WHERE slot_number IS NULL
  UNION ALL SELECT 'parking_slots' AS table_name, slot_id AS row_id, 'status:not_null' AS check_name FROM parking_slots WHERE status IS NULL
  UNION ALL SELECT 'parking_slots' AS table_name, slot_id AS row_id, 'is_reserved:not_null' AS check_name FROM parking_slots WHERE is_reserved IS NULL
  UNION ALL SELECT 'parking_slots' AS table_name, slot_id AS row_id, 'floor_number:not_null' AS check_name FROM parking_slots WHERE floor_number IS NULL
  UNION ALL SELECT 'parking_slots' AS table_name, slot_id AS row_id, 'slot_number:length' AS check_name FROM parking_slots WHERE length(slot_number) > 10
  UNION ALL SELECT 'parking_slots' AS table_name, slot_id AS row_id, 'status:domain' AS check_name FROM parking_slots WHERE lower(trim(status)) NOT IN ('available', 'occupied', 'reserved')
  UNION ALL SELECT 'rates' AS table_name, rate_id AS row_id, 'rate_id:not_null' AS check_name FROM rates WHERE rate_id IS NULL
  UNION ALL SELECT 'rates' AS table_name, rate_id AS row_id, 'vehicle_type:not_null' AS check_name FROM rates WHERE vehicle_type IS NULL
  UNION ALL SELECT 'rates' AS table_name, rate_id AS row_id, 'price_per_hour:not_null' AS check_name FROM rates WHERE price_per_hour IS NULL
  UNION ALL SELECT 'rates' AS table_name, rate_id AS row_id, 'price_per_hour:positive' AS check_name FROM rates WHERE price_per_hour <= 0
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'pricing_id:not_null' AS check_name FROM dynamic_pricing WHERE pricing_id IS NULL
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'vehicle_type:not_null' AS check_name FROM dynamic_pricing WHERE vehicle_type IS NULL
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'slot_type:not_null' AS check_name FROM dynamic_pricing WHERE slot_type IS NULL
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'start_sec:not_null' AS check_name FROM dynamic_pricing WHERE start_sec IS NULL
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'end_sec:not_null' AS check_name FROM dynamic_pricing WHERE end_sec IS NULL
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'day_type:not_null' AS check_name FROM dynamic_pricing WHERE day_type IS NULL
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'demand_level:not_null' AS check_name FROM dynamic_pricing WHERE demand_level IS NULL
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'price_per_hour:not_null' AS check_name FROM dynamic_pricing WHERE price_per_hour IS NULL
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'day_type:domain' AS check_name FROM dynamic_pricing WHERE lower(trim(day_type)) NOT IN ('weekday', 'weekend', 'any')
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'demand_level:domain' AS check_name FROM dynamic_pricing WHERE lower(trim(demand_level)) NOT IN ('low', 'medium', 'high')
  UNION ALL SELECT 'dynamic_pricing' AS table_name, pricing_id AS row_id, 'price_per_hour:positive' AS check_name FROM dynamic_pricing WHERE price_per_hour <= 0
  UNION ALL SELECT 'parking_records' AS table_name, record_id AS row_id, 'record_id:not_null' AS check_name FROM parking_records WHERE record_id IS NULL
  UNION ALL SELECT 'parking_records' AS table_name, record_id AS row_id, 'vehicle_id:not_null' AS check_name FROM parking_records WHERE vehicle_id IS NULL
  UNION ALL SELECT 'parking_records' AS table_name, record_id AS row_id, 'slot_id:not_null' AS check_name FROM parking_records WHERE slot_id IS NULL
  UNION ALL SELECT 'parking_records' AS table_name, record_id AS row_id, 'entry_time:not_null' AS check_name FROM parking_records WHERE entry_time IS NULL
  UNION ALL SELECT 'reservations' AS table_name, reservation_id AS row_id, 'reservation_id:not_null' AS check_name FROM reservations WHERE reservation_id IS NULL
  UNION ALL SELECT 'reservations' AS table_name, reservation_id AS row_id, 'vehicle_id:not_null' AS check_name FROM reservations WHERE vehicle_id IS NULL
  UNION ALL SELECT 'reservations' AS table_name, reservation_id AS row_id, 'slot_id:not_null' AS check_name FROM reservations WHERE slot_id IS NULL
  UNION ALL SELECT 'reservations' AS table_name, reservation_id AS row_id, 'start_time:not_null' AS check_name FROM reservations WHERE start_time IS NULL
  UNION ALL SELECT 'reservations' AS table_name, reservation_id AS row_id, 'end_time:not_null' AS check_name FROM reservations WHERE end_time IS NULL
  UNION ALL SELECT 'reservations' AS table_name, reservation_id AS row_id, 'status:not_null' AS check_name FROM reservations WHERE status IS NULL
  UNION ALL SELECT 'reservations' AS table_name, reservation_id AS row_id, 'status:domain' AS check_name FROM reservations WHERE lower(trim(status)) NOT IN ('active', 'cancelled', 'completed')
  UNION ALL SELECT 'reservations' AS table_name, reservation_id AS row_id, 'end_time:order' AS check_name FROM reservations WHERE end_time <= start_time
  UNION ALL SELECT 'fines' AS table_name, fine_id AS row_id, 'fine_id:not_null' AS check_name FROM fines WHERE fine_id IS NULL
  UNION ALL SELECT 'fines' AS table_name, fine_id AS row_id, 'reason:not_null' AS check_name FROM fines WHERE reason IS NULL
  UNION ALL SELECT 'fines' AS table_name, fine_id AS row_id, 'amount:not_null' AS check_name FROM fines WHERE amount IS NULL
  UNION ALL SELECT 'fines' AS table_name, fine_id AS row_id, 'issued_at:not_null' AS check_name FROM fines WHERE issued_at IS NULL
  UNION ALL SELECT 'fines' AS table_name, fine_id AS row_id, 'status:not_null' AS check_name FROM fines WHERE status IS NULL
  UNION ALL SELECT 'fines' AS table_name, fine_id AS row_id, 'reason:length' AS check_name FROM fines WHERE length(reason) > 100
  UNION ALL SELECT 'fines' AS table_name, fine_id AS row_id, 'status:domain' AS check_name FROM fines WHERE lower(trim(status)) NOT IN ('unpaid', 'paid')
  UNION ALL SELECT 'fines' AS table_name, fine_id AS row_id, 'amount:positive' AS check_name FROM fines WHERE amount <= 0
  UNION ALL SELECT 'payments' AS table_name, payment_id AS row_id, 'payment_id:not_null' AS check_name FROM payments WHERE payment_id IS NULL
  UNION ALL SELECT 'payments' AS table_name, payment_id AS row_id, 'amount:not_null' AS check_name FROM payments WHERE amount IS NULL
  UNION ALL SELECT 'payments' AS table_name, payment_id AS row_id, 'payment_method:not_null' AS check_name FROM payments WHERE payment_method IS NULL
  UNION ALL SELECT 'payments' AS table_name, payment_id AS row_id, 'payment_time:not_null' AS check_name FROM payments WHERE payment_time IS NULL
  UNION ALL SELECT 'payments' AS table_name, payment_id AS row_id, 'status:not_null' AS check_name FROM payments WHERE status IS NULL
  UNION ALL SELECT 'payments' AS table_name, payment_id AS row_id, 'payment_method:domain' AS check_name FROM payments WHERE lower(trim(payment_method)) NOT IN ('cash', 'card', 'online', 'pending')
  UNION ALL SELECT 'payments' AS table_name, payment_id AS row_id, 'status:domain' AS check_name FROM payments WHERE lower(trim(status)) NOT IN ('pending', 'paid', 'failed')
  UNION ALL SELECT 'analytics' AS table_name, analytics_id AS row_id, 'analytics_id:not_null' AS check_name FROM analytics WHERE analytics_id IS NULL
  UNION ALL SELECT 'analytics' AS table_name, analytics_id AS row_id, 'report_date:not_null' AS check_name FROM analytics WHERE report_date IS NULL
  UNION ALL SELECT 'analytics' AS table_name, analytics_id AS row_id, 'total_vehicles:not_null' AS check_name FROM analytics WHERE total_vehicles IS NULL
  UNION ALL SELECT 'analytics' AS table_name, analytics_id AS row_id, 'total_revenue:not_null' AS check_name FROM analytics WHERE total_revenue IS NULL
  UNION ALL SELECT 'analytics' AS table_name, analytics_id AS row_id, 'ev_usage_count:not_null' AS check_name FROM analytics WHERE ev_usage_count IS NULL
  UNION ALL SELECT 'analytics' AS table_name, analytics_id AS row_id, 'vip_usage_count:not_null' AS check_name FROM analytics WHERE vip_usage_count IS NULL
  UNION ALL SELECT 'analytics' AS table_name, analytics_id AS row_id, 'generated_at:not_null' AS check_name FROM analytics WHERE generated_at IS NULL
)
