-- Per day with an entry or a Paid payment: entries and Paid revenue.
WITH s AS (SELECT DISTINCT * FROM parking_records),
p AS (SELECT DISTINCT * FROM payments WHERE lower(trim(status)) = 'paid'),
e AS (SELECT entry_time::DATE AS d, count(*) AS n FROM s GROUP BY 1),
r AS (SELECT payment_time::DATE AS d, sum(amount) AS amt FROM p GROUP BY 1)
SELECT coalesce(e.d, r.d) AS report_date, coalesce(e.n, 0)::BIGINT AS total_vehicles,
       CAST(coalesce(r.amt, 0) AS DECIMAL(18,2)) AS total_revenue
FROM e FULL OUTER JOIN r ON e.d = r.d
