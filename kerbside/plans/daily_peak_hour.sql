-- Per day, the hour with the most entries, earliest on ties.
WITH s AS (SELECT DISTINCT * FROM parking_records),
h AS (SELECT entry_time::DATE AS d, hour(entry_time) AS hr, count(*) AS n FROM s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY n DESC, hr) AS rn FROM h)
SELECT d AS report_date, hr::VARCHAR || ':00' AS peak_hour, n::BIGINT AS peak_entries FROM r WHERE rn = 1
