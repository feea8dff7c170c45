-- Paid revenue per payment date and payment type.
WITH p AS (SELECT DISTINCT * FROM payments WHERE lower(trim(status)) = 'paid')
SELECT payment_time::DATE AS report_date,
       CASE WHEN fine_id IS NOT NULL THEN 'Fine' WHEN reservation_id IS NOT NULL THEN 'Reservation'
            ELSE 'Parking' END AS payment_type,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*)::BIGINT AS payments
FROM p GROUP BY 1, 2
