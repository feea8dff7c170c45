-- Issued fines: a reason of at most 100 characters, a positive amount, and known links.
WITH r AS (SELECT DISTINCT seq, event_time, record_id, user_id, vehicle_id, reason, amount
           FROM api_requests WHERE lower(trim(kind)) = 'issue_fine'),
d AS (SELECT r.*, CASE WHEN reason IS NULL OR reason = '' THEN 'missing reason'
                       WHEN length(reason) > 100 THEN 'reason too long'
                       WHEN amount IS NULL OR amount <= 0 THEN 'amount must be positive'
                       WHEN record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM parking_records)
                         THEN 'unknown session'
                       WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) THEN 'unknown user'
                       WHEN vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
                         THEN 'unknown vehicle' END AS why FROM r),
top AS (SELECT coalesce(max(fine_id), 0) AS m FROM fines),
a AS (SELECT d.seq, top.m + row_number() OVER (ORDER BY d.seq) AS new_id FROM d CROSS JOIN top WHERE d.why IS NULL)
SELECT d.seq, CASE WHEN d.why IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, d.why AS reject_reason,
       a.new_id::BIGINT AS fine_id, CASE WHEN d.why IS NULL THEN d.record_id END AS record_id,
       CASE WHEN d.why IS NULL THEN d.user_id END AS user_id,
       CASE WHEN d.why IS NULL THEN d.vehicle_id END AS vehicle_id,
       CASE WHEN d.why IS NULL THEN d.reason END AS reason, CASE WHEN d.why IS NULL THEN d.amount END AS amount,
       CASE WHEN d.why IS NULL THEN d.event_time END AS issued_at,
       CASE WHEN d.why IS NULL THEN 'Unpaid' END AS status
FROM d LEFT JOIN a ON a.seq = d.seq
