-- Settlements: desk requests always apply, online ones only to a payment not yet Paid.
WITH r AS (SELECT DISTINCT seq, channel, payment_id, payment_method FROM api_requests
           WHERE lower(trim(kind)) = 'settle'),
p AS (SELECT DISTINCT payment_id, status FROM payments),
j AS (SELECT r.seq, r.payment_id, coalesce(lower(trim(r.channel)) = 'desk', false) AS is_desk,
             p.payment_id IS NOT NULL AS known, coalesce(lower(trim(p.status)) = 'paid', false) AS was_paid,
             r.payment_method FROM r LEFT JOIN p ON p.payment_id = r.payment_id),
m AS (SELECT *, CASE WHEN payment_method IS NULL OR payment_method = ''
                     THEN (CASE WHEN is_desk THEN 'Cash' ELSE 'Card' END)
                     ELSE CASE lower(trim(payment_method)) WHEN 'cash' THEN 'Cash' WHEN 'card' THEN 'Card' WHEN 'online' THEN 'Online' WHEN 'pending' THEN 'Pending' END END AS method FROM j),
k AS (SELECT *, (known AND method IS NOT NULL) AND
                row_number() OVER (PARTITION BY payment_id, known AND method IS NOT NULL ORDER BY seq) = 1
                AS is_first FROM m),
d AS (SELECT *, CASE WHEN NOT known THEN 'unknown payment' WHEN method IS NULL THEN 'invalid payment method'
                     WHEN NOT is_desk AND (was_paid OR NOT is_first) THEN 'payment already paid' END AS why,
             is_desk AND NOT known AS ignored FROM k)
SELECT seq, CASE WHEN ignored THEN 'ignored' WHEN why IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome,
       CASE WHEN why IS NOT NULL AND NOT ignored THEN why END AS reject_reason, payment_id,
       CASE WHEN why IS NULL THEN method END AS payment_method,
       coalesce(why IS NULL AND NOT was_paid AND is_first, false) AS became_paid
FROM d
