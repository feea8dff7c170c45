-- Duration labels: Active while open, else hours rounded up with 'h'.
WITH s AS (SELECT DISTINCT record_id, entry_time, exit_time FROM parking_records),
h AS (SELECT record_id, exit_time,
             ceil(date_diff('microsecond', entry_time, exit_time) / 3600000000.0)::BIGINT AS hours FROM s)
SELECT record_id, hours, CASE WHEN exit_time IS NULL THEN 'Active' ELSE hours::VARCHAR || 'h' END AS duration_label
FROM h
