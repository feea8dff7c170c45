-- Entries per hour for the last 14 dates and the week after them: the mean of the same hour in the eight weeks before.
WITH c AS (SELECT date_trunc('hour', entry_time) AS h, count(*) AS n
           FROM (SELECT DISTINCT record_id, entry_time FROM parking_records) GROUP BY 1),
b AS (SELECT date_trunc('day', min(h))::TIMESTAMP AS f, date_trunc('day', max(h))::TIMESTAMP + INTERVAL 1 DAY AS e FROM c),
p AS (SELECT f, e - INTERVAL 14 DAY AS origin, e AS until, true AS measured FROM b
      UNION ALL SELECT f, e, e + INTERVAL 7 DAY, false FROM b),
t AS (SELECT origin, measured, unnest(generate_series(origin, until - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h FROM p),
past AS (SELECT origin, unnest(generate_series(greatest(f, origin - INTERVAL 56 DAY), origin - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h
         FROM p),
m AS (SELECT origin, dayofweek(past.h) AS d, hour(past.h) AS o, avg(coalesce(n, 0)) AS usual
      FROM past LEFT JOIN c ON c.h = past.h GROUP BY ALL)
SELECT t.h AS hour_start, CASE WHEN measured THEN coalesce(n, 0) END AS actual_entries, coalesce(usual, 0.0) AS forecast_entries
FROM t LEFT JOIN c ON c.h = t.h LEFT JOIN m ON m.origin = t.origin AND m.d = dayofweek(t.h) AND m.o = hour(t.h)
