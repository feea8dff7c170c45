-- Summary tiles over the whole payment ledger (one row per distinct payment).
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(status)) = 'paid'), 0) AS DECIMAL(18,2)) AS paid_total,
       (count(*) FILTER (WHERE lower(trim(status)) = 'paid'))::BIGINT AS paid_count,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(status)) = 'pending'), 0) AS DECIMAL(18,2)) AS pending_total,
       (count(*) FILTER (WHERE lower(trim(status)) = 'pending'))::BIGINT AS pending_count,
       (count(*) FILTER (WHERE lower(trim(payment_method)) = 'cash'))::BIGINT AS cash_count,
       (count(*) FILTER (WHERE lower(trim(payment_method)) IN ('card', 'online')))::BIGINT AS card_online_count
FROM p
