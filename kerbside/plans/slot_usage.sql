-- Distinct sessions per slot id.
SELECT slot_id, count(DISTINCT record_id)::BIGINT AS usage_count FROM parking_records GROUP BY slot_id
