-- Summary tiles over the whole fine ledger (one row per fine).
SELECT CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(status)) = 'unpaid'), 0) AS DECIMAL(18,2)) AS unpaid_total,
       (count(*) FILTER (WHERE lower(trim(status)) = 'unpaid'))::BIGINT AS unpaid_count,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(status)) = 'paid'), 0) AS DECIMAL(18,2)) AS paid_total,
       (count(*) FILTER (WHERE lower(trim(status)) = 'paid'))::BIGINT AS paid_count,
       count(*)::BIGINT AS total_count
FROM fines
