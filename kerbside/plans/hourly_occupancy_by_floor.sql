-- Occupied slot-hours per floor and clock hour, each closed stay split over its hours.
WITH s AS (SELECT DISTINCT record_id, slot_id, entry_time, exit_time FROM parking_records
           WHERE exit_time IS NOT NULL AND exit_time > entry_time),
j AS (SELECT s.*, p.floor_number FROM s JOIN parking_slots p ON p.slot_id = s.slot_id),
h AS (SELECT floor_number, entry_time, exit_time,
             unnest(generate_series(date_trunc('hour', entry_time), date_trunc('hour', exit_time),
                                    INTERVAL 1 HOUR)) AS hs FROM j),
o AS (SELECT floor_number, hs,
             date_diff('microsecond', greatest(entry_time, hs), least(exit_time, hs + INTERVAL 1 HOUR))
               / 3600000000.0 AS hrs FROM h),
a AS (SELECT floor_number, hs AS hour_start, sum(hrs) AS t FROM o WHERE hrs > 0 GROUP BY 1, 2),
f AS (SELECT floor_number, count(*) AS n FROM parking_slots GROUP BY 1)
SELECT a.floor_number, a.hour_start, a.t AS occupied_slot_hours, a.t / f.n * 100.0 AS occupancy_pct
FROM a JOIN f ON f.floor_number = a.floor_number WHERE a.t > 0
