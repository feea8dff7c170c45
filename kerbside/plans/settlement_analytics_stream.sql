-- Analytics after all settlements: dates on which a payment became Paid get fresh entries and revenue, others stay.
WITH p AS (SELECT DISTINCT * FROM payments),
v AS (SELECT DISTINCT payment_id FROM api_requests WHERE lower(trim(kind)) = 'settle'
      AND (payment_method IS NULL OR payment_method = '' OR lower(trim(payment_method)) IN ('cash', 'card', 'online', 'pending'))),
became AS (SELECT p.* FROM p SEMI JOIN v ON v.payment_id = p.payment_id WHERE lower(trim(status)) IS DISTINCT FROM 'paid'),
d AS (SELECT DISTINCT payment_time::DATE AS report_date FROM became),
r AS (SELECT payment_time::DATE AS report_date, sum(amount) AS revenue
      FROM (SELECT * FROM p WHERE lower(trim(status)) = 'paid' UNION ALL SELECT * FROM became) GROUP BY 1),
e AS (SELECT entry_time::DATE AS report_date, count(DISTINCT record_id) AS n FROM parking_records GROUP BY 1),
f AS (SELECT report_date, coalesce(n, 0) AS n, revenue FROM d LEFT JOIN r USING (report_date) LEFT JOIN e USING (report_date)),
fresh AS (SELECT (SELECT coalesce(max(analytics_id), 0) FROM analytics) + row_number() OVER (ORDER BY report_date) AS analytics_id,
                 report_date, n, revenue FROM f WHERE report_date NOT IN (SELECT report_date FROM analytics))
SELECT a.analytics_id, a.report_date, coalesce(f.n, a.total_vehicles) AS total_vehicles,
       coalesce(f.revenue, a.total_revenue)::DECIMAL(18,2) AS total_revenue, a.peak_hour, a.occupancy_rate,
       a.ev_usage_count, a.vip_usage_count, a.generated_at
FROM analytics a LEFT JOIN f USING (report_date)
UNION ALL
SELECT analytics_id, report_date, n, revenue::DECIMAL(18,2), NULL, NULL, 0, 0,
       (SELECT max(entry_time) FROM parking_records) FROM fresh
