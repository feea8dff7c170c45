-- The daily report of every active date upserted into analytics, as of the latest entry.
WITH s AS (SELECT DISTINCT * FROM parking_records),
p AS (SELECT DISTINCT * FROM payments WHERE lower(trim(status)) = 'paid'),
e AS (SELECT entry_time::DATE AS d, count(*) AS n FROM s GROUP BY 1),
r AS (SELECT payment_time::DATE AS d, sum(amount) AS amt FROM p GROUP BY 1),
t AS (SELECT coalesce(e.d, r.d) AS d, coalesce(e.n, 0) AS n, coalesce(r.amt, 0) AS amt
      FROM e FULL OUTER JOIN r ON e.d = r.d),
hh AS (SELECT entry_time::DATE AS d, hour(entry_time) AS hr, count(*) AS c FROM s GROUP BY 1, 2),
pk AS (SELECT d, hr::VARCHAR || ':00' AS peak FROM (
         SELECT *, row_number() OVER (PARTITION BY d ORDER BY c DESC, hr) AS rn FROM hh) WHERE rn = 1),
ev AS (SELECT s.entry_time::DATE AS d, count(*) AS n FROM s JOIN vehicles v ON v.vehicle_id = s.vehicle_id
       WHERE lower(trim(v.vehicle_type)) = 'ev' GROUP BY 1),
ns AS (SELECT count(*) AS n FROM parking_slots),
fresh AS (SELECT t.d, t.n, t.amt, pk.peak,
                 CASE WHEN ns.n > 0 THEN t.n / ns.n * 100.0 ELSE 0.0 END AS occ, coalesce(ev.n, 0) AS evn
          FROM t LEFT JOIN pk ON pk.d = t.d LEFT JOIN ev ON ev.d = t.d CROSS JOIN ns),
top AS (SELECT coalesce(max(analytics_id), 0) AS m FROM analytics),
newd AS (SELECT f.d, top.m + row_number() OVER (ORDER BY f.d) AS nid FROM fresh f CROSS JOIN top
         WHERE f.d NOT IN (SELECT report_date FROM analytics)),
gen AS (SELECT max(entry_time) AS g FROM parking_records)
SELECT coalesce(a.analytics_id, newd.nid)::BIGINT AS analytics_id, coalesce(a.report_date, f.d) AS report_date,
       (CASE WHEN f.d IS NOT NULL THEN f.n ELSE a.total_vehicles END)::BIGINT AS total_vehicles,
       CAST(CASE WHEN f.d IS NOT NULL THEN f.amt ELSE a.total_revenue END AS DECIMAL(18,2)) AS total_revenue,
       CASE WHEN f.d IS NOT NULL THEN f.peak ELSE a.peak_hour END AS peak_hour,
       (CASE WHEN f.d IS NOT NULL THEN f.occ ELSE a.occupancy_rate END)::DOUBLE AS occupancy_rate,
       (CASE WHEN f.d IS NOT NULL THEN f.evn ELSE a.ev_usage_count END)::BIGINT AS ev_usage_count,
       coalesce(a.vip_usage_count, 0)::BIGINT AS vip_usage_count,
       CASE WHEN f.d IS NOT NULL THEN gen.g ELSE a.generated_at END AS generated_at
FROM analytics a FULL OUTER JOIN fresh f ON a.report_date = f.d
     LEFT JOIN newd ON newd.d = f.d CROSS JOIN gen
