-- Key values held by two or more stored rows, text keys lower-cased and right-trimmed.
SELECT 'users' AS table_name, 'user_id' AS key_name, user_id::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM users WHERE user_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'users' AS table_name, 'email' AS key_name, lower(rtrim(email)) AS key_value, count(*)::BIGINT AS rows FROM users WHERE email IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'vehicles' AS table_name, 'vehicle_id' AS key_name, vehicle_id::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'vehicles' AS table_name, 'plate_number' AS key_name, lower(rtrim(plate_number)) AS key_value, count(*)::BIGINT AS rows FROM vehicles WHERE plate_number IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'parking_slots' AS table_name, 'slot_id' AS key_name, slot_id::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM parking_slots WHERE slot_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'parking_slots' AS table_name, 'slot_number' AS key_name, lower(rtrim(slot_number)) AS key_value, count(*)::BIGINT AS rows FROM parking_slots WHERE slot_number IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'rates' AS table_name, 'rate_id' AS key_name, rate_id::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM rates WHERE rate_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'rates' AS table_name, 'vehicle_type' AS key_name, lower(rtrim(vehicle_type)) AS key_value, count(*)::BIGINT AS rows FROM rates WHERE vehicle_type IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'dynamic_pricing' AS table_name, 'pricing_id' AS key_name, pricing_id::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM dynamic_pricing WHERE pricing_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'dynamic_pricing' AS table_name, 'vehicle_type,slot_type,day_type,start_sec,end_sec' AS key_name, lower(rtrim(vehicle_type)) || '|' || lower(rtrim(slot_type)) || '|' || lower(rtrim(day_type)) || '|' || start_sec::VARCHAR || '|' || end_sec::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM dynamic_pricing WHERE vehicle_type IS NOT NULL AND slot_type IS NOT NULL AND day_type IS NOT NULL AND start_sec IS NOT NULL AND end_sec IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'parking_records' AS table_name, 'record_id' AS key_name, record_id::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM parking_records WHERE record_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'reservations' AS table_name, 'reservation_id' AS key_name, reservation_id::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM reservations WHERE reservation_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'fines' AS table_name, 'fine_id' AS key_name, fine_id::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM fines WHERE fine_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS key_name, payment_id::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM payments WHERE payment_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'analytics' AS table_name, 'analytics_id' AS key_name, analytics_id::VARCHAR AS key_value, count(*)::BIGINT AS rows FROM analytics WHERE analytics_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'analytics' AS table_name, 'report_date' AS key_name, strftime(report_date, '%Y-%m-%d') AS key_value, count(*)::BIGINT AS rows FROM analytics WHERE report_date IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
