-- Non-null foreign-key values with no parent row, over the declared links.
SELECT DISTINCT * FROM (
  SELECT 'vehicles' AS child_table, 'user_id' AS child_column, c.vehicle_id AS row_id, c.user_id AS missing_value FROM vehicles c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
  UNION ALL SELECT 'parking_records' AS child_table, 'vehicle_id' AS child_column, c.record_id AS row_id, c.vehicle_id AS missing_value FROM parking_records c WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
  UNION ALL SELECT 'parking_records' AS child_table, 'slot_id' AS child_column, c.record_id AS row_id, c.slot_id AS missing_value FROM parking_records c WHERE c.slot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parking_slots p WHERE p.slot_id = c.slot_id)
  UNION ALL SELECT 'payments' AS child_table, 'record_id' AS child_column, c.payment_id AS row_id, c.record_id AS missing_value FROM payments c WHERE c.record_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parking_records p WHERE p.record_id = c.record_id)
  UNION ALL SELECT 'payments' AS child_table, 'reservation_id' AS child_column, c.payment_id AS row_id, c.reservation_id AS missing_value FROM payments c WHERE c.reservation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservations p WHERE p.reservation_id = c.reservation_id)
  UNION ALL SELECT 'payments' AS child_table, 'fine_id' AS child_column, c.payment_id AS row_id, c.fine_id AS missing_value FROM payments c WHERE c.fine_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fines p WHERE p.fine_id = c.fine_id)
  UNION ALL SELECT 'reservations' AS child_table, 'vehicle_id' AS child_column, c.reservation_id AS row_id, c.vehicle_id AS missing_value FROM reservations c WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
  UNION ALL SELECT 'reservations' AS child_table, 'slot_id' AS child_column, c.reservation_id AS row_id, c.slot_id AS missing_value FROM reservations c WHERE c.slot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parking_slots p WHERE p.slot_id = c.slot_id)
  UNION ALL SELECT 'reservations' AS child_table, 'user_id' AS child_column, c.reservation_id AS row_id, c.user_id AS missing_value FROM reservations c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
  UNION ALL SELECT 'fines' AS child_table, 'record_id' AS child_column, c.fine_id AS row_id, c.record_id AS missing_value FROM fines c WHERE c.record_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parking_records p WHERE p.record_id = c.record_id)
  UNION ALL SELECT 'fines' AS child_table, 'user_id' AS child_column, c.fine_id AS row_id, c.user_id AS missing_value FROM fines c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
  UNION ALL SELECT 'fines' AS child_table, 'vehicle_id' AS child_column, c.fine_id AS row_id, c.vehicle_id AS missing_value FROM fines c WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
)
