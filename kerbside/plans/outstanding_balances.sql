-- Pending payments that settle no fine and Unpaid fines, per user they are attributed to.
WITH s AS (SELECT r.record_id, u.user_id FROM (SELECT DISTINCT * FROM parking_records) r
           JOIN vehicles v ON v.vehicle_id = r.vehicle_id JOIN users u ON u.user_id = v.user_id),
b AS (SELECT r.reservation_id, u.user_id FROM reservations r JOIN users u ON u.user_id = r.user_id),
i AS (SELECT coalesce(s.user_id, b.user_id) AS user_id, FALSE AS fine, p.amount, p.payment_time AS since
      FROM (SELECT DISTINCT * FROM payments WHERE lower(trim(status)) = 'pending' AND fine_id IS NULL) p
      LEFT JOIN s ON s.record_id = p.record_id LEFT JOIN b ON b.reservation_id = p.reservation_id
      UNION ALL
      SELECT coalesce(s.user_id, u.user_id), TRUE, f.amount, f.issued_at
      FROM (SELECT DISTINCT * FROM fines WHERE lower(trim(status)) = 'unpaid') f
      LEFT JOIN s ON s.record_id = f.record_id LEFT JOIN users u ON u.user_id = f.user_id),
g AS (SELECT user_id, count(*) FILTER (NOT fine) AS np, coalesce(sum(amount) FILTER (NOT fine), 0) AS ap,
             count(*) FILTER (fine) AS nf, coalesce(sum(amount) FILTER (fine), 0) AS af, min(since) AS since
      FROM i GROUP BY 1)
SELECT g.user_id, u.name, u.email, np AS pending_payments, CAST(ap AS DECIMAL(18,2)) AS pending_amount,
       nf AS unpaid_fines, CAST(af AS DECIMAL(18,2)) AS fine_amount, CAST(ap + af AS DECIMAL(18,2)) AS total_due,
       since AS oldest_item
FROM g LEFT JOIN users u ON u.user_id = g.user_id
