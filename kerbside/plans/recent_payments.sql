-- The five newest payments of any status.
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT payment_id, amount, payment_method, status, payment_time FROM p
ORDER BY payment_time DESC, payment_id DESC LIMIT 5
