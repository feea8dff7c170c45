-- Paid total and count per payment method label.
WITH p AS (SELECT DISTINCT * FROM payments WHERE lower(trim(status)) = 'paid')
SELECT CASE lower(trim(payment_method)) WHEN 'cash' THEN 'Cash' WHEN 'card' THEN 'Card'
         WHEN 'online' THEN 'Online' WHEN 'pending' THEN 'Pending'
         ELSE lower(trim(payment_method)) END AS payment_method,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue, count(*)::BIGINT AS transactions
FROM p GROUP BY 1
