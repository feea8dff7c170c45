-- Per vehicle type over distinct closed sessions: count, stored-fee total, truncated mean.
WITH s AS (SELECT DISTINCT * FROM parking_records WHERE exit_time IS NOT NULL)
SELECT lower(trim(v.vehicle_type)) AS vehicle_type, count(*)::BIGINT AS total_sessions,
       CAST(sum(coalesce(s.fee, 0)) AS DECIMAL(18,2)) AS total_revenue,
       CAST(((sum(coalesce(s.fee, 0)) * 100)::HUGEINT * 10000 // count(*))::DECIMAL(38,0) * 0.000001
            AS DECIMAL(18,6)) AS avg_fee
FROM s JOIN vehicles v USING (vehicle_id)
GROUP BY 1
