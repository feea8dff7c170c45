-- Every day with entries and every floor: sessions per slot and the share of slots used.
WITH s AS (SELECT DISTINCT * FROM parking_records),
d AS (SELECT DISTINCT entry_time::DATE AS d FROM s),
f AS (SELECT floor_number, count(*) AS slots FROM parking_slots GROUP BY 1),
u AS (SELECT s.entry_time::DATE AS d, k.floor_number, count(*) AS n, count(DISTINCT s.slot_id) AS used
      FROM s JOIN parking_slots k ON k.slot_id = s.slot_id GROUP BY 1, 2)
SELECT d.d AS report_date, f.floor_number, f.slots, coalesce(u.n, 0)::BIGINT AS sessions,
       coalesce(u.n, 0)::DOUBLE / f.slots AS sessions_per_slot, coalesce(u.used, 0)::BIGINT AS used_slots,
       coalesce(u.used, 0)::DOUBLE / f.slots * 100 AS used_pct
FROM d CROSS JOIN f LEFT JOIN u ON u.d = d.d AND u.floor_number IS NOT DISTINCT FROM f.floor_number
