-- Per table: rows read and rows left after dropping rows repeated in full.
SELECT 'users' AS table_name, (SELECT count(*) FROM users)::BIGINT AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM users))::BIGINT AS distinct_rows
UNION ALL SELECT 'vehicles', (SELECT count(*) FROM vehicles), (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicles))
UNION ALL SELECT 'parking_slots', (SELECT count(*) FROM parking_slots), (SELECT count(*) FROM (SELECT DISTINCT * FROM parking_slots))
UNION ALL SELECT 'rates', (SELECT count(*) FROM rates), (SELECT count(*) FROM (SELECT DISTINCT * FROM rates))
UNION ALL SELECT 'dynamic_pricing', (SELECT count(*) FROM dynamic_pricing), (SELECT count(*) FROM (SELECT DISTINCT * FROM dynamic_pricing))
UNION ALL SELECT 'parking_records', (SELECT count(*) FROM parking_records), (SELECT count(*) FROM (SELECT DISTINCT * FROM parking_records))
UNION ALL SELECT 'reservations', (SELECT count(*) FROM reservations), (SELECT count(*) FROM (SELECT DISTINCT * FROM reservations))
UNION ALL SELECT 'fines', (SELECT count(*) FROM fines), (SELECT count(*) FROM (SELECT DISTINCT * FROM fines))
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM payments))
UNION ALL SELECT 'analytics', (SELECT count(*) FROM analytics), (SELECT count(*) FROM (SELECT DISTINCT * FROM analytics))
UNION ALL SELECT 'slot_events', (SELECT count(*) FROM slot_events), (SELECT count(*) FROM (SELECT DISTINCT * FROM slot_events))
UNION ALL SELECT 'api_requests', (SELECT count(*) FROM api_requests), (SELECT count(*) FROM (SELECT DISTINCT * FROM api_requests))
