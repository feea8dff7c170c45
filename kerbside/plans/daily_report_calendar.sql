-- The daily report for every date from the first entry or Paid payment to the last.
WITH s AS (SELECT DISTINCT * FROM parking_records),
p AS (SELECT DISTINCT * FROM payments WHERE lower(trim(status)) = 'paid'),
t AS (SELECT entry_time::DATE AS d FROM s UNION ALL SELECT payment_time::DATE FROM p),
cal AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM t),
e AS (SELECT entry_time::DATE AS d, count(*) AS n FROM s GROUP BY 1),
r AS (SELECT payment_time::DATE AS d, sum(amount) AS amt FROM p GROUP BY 1),
h AS (SELECT d, arg_max(hr, (c, -hr)) AS hr FROM (
        SELECT entry_time::DATE AS d, hour(entry_time) AS hr, count(*) AS c FROM s GROUP BY 1, 2) GROUP BY d),
ev AS (SELECT s.entry_time::DATE AS d, count(*) AS n FROM s
       WHERE s.vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE lower(trim(vehicle_type)) = 'ev') GROUP BY 1)
SELECT cal.d AS report_date, coalesce(e.n, 0)::BIGINT AS total_vehicles,
       CAST(coalesce(r.amt, 0) AS DECIMAL(18,2)) AS total_revenue, h.hr::VARCHAR || ':00' AS peak_hour,
       coalesce(coalesce(e.n, 0)::DOUBLE / nullif((SELECT count(*) FROM parking_slots), 0) * 100, 0) AS occupancy_rate,
       coalesce(ev.n, 0)::BIGINT AS ev_usage_count
FROM cal LEFT JOIN e ON e.d = cal.d LEFT JOIN r ON r.d = cal.d LEFT JOIN h ON h.d = cal.d LEFT JOIN ev ON ev.d = cal.d
