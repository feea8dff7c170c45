-- Entry counts and Paid revenue upserted into analytics, as of the latest entry.
WITH s AS (SELECT DISTINCT * FROM parking_records),
p AS (SELECT DISTINCT * FROM payments WHERE lower(trim(status)) = 'paid'),
e AS (SELECT entry_time::DATE AS d, count(*) AS n FROM s GROUP BY 1),
r AS (SELECT payment_time::DATE AS d, sum(amount) AS amt FROM p GROUP BY 1),
t AS (SELECT coalesce(e.d, r.d) AS d, coalesce(e.n, 0) AS n, coalesce(r.amt, 0) AS amt
      FROM e FULL OUTER JOIN r ON e.d = r.d),
top AS (SELECT coalesce(max(analytics_id), 0) AS m FROM analytics),
newd AS (SELECT t.d, top.m + row_number() OVER (ORDER BY t.d) AS nid FROM t CROSS JOIN top
         WHERE t.d NOT IN (SELECT report_date FROM analytics)),
gen AS (SELECT max(entry_time) AS g FROM parking_records)
SELECT coalesce(a.analytics_id, newd.nid)::BIGINT AS analytics_id, coalesce(a.report_date, t.d) AS report_date,
       (CASE WHEN t.d IS NOT NULL THEN t.n ELSE a.total_vehicles END)::BIGINT AS total_vehicles,
       CAST(CASE WHEN t.d IS NOT NULL THEN t.amt ELSE a.total_revenue END AS DECIMAL(18,2)) AS total_revenue,
       a.peak_hour, a.occupancy_rate,
       coalesce(a.ev_usage_count, 0)::BIGINT AS ev_usage_count,
       coalesce(a.vip_usage_count, 0)::BIGINT AS vip_usage_count,
       CASE WHEN a.report_date IS NULL THEN gen.g ELSE a.generated_at END AS generated_at
FROM analytics a FULL OUTER JOIN t ON a.report_date = t.d
     LEFT JOIN newd ON newd.d = t.d CROSS JOIN gen
