-- Account sign-ups: required fields, valid role, a new email.
WITH r AS (SELECT DISTINCT seq, event_time, name, email, password, role FROM api_requests WHERE lower(trim(kind)) = 'register_user'),
s AS (SELECT r.*, CASE WHEN name IS NULL OR name = '' OR email IS NULL OR email = '' OR password IS NULL OR password = '' THEN 'missing field' WHEN length(name) > 50 THEN 'name too long' WHEN length(email) > 100 THEN 'email too long' WHEN (CASE WHEN role IS NULL OR role = '' THEN 'user' ELSE lower(trim(role)) END) NOT IN ('admin', 'user') THEN 'invalid role' END AS static,
             coalesce(lower(rtrim(email)) IN (SELECT lower(rtrim(email)) FROM users), false) AS taken
      FROM r),
v AS (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(email)), static IS NULL AND NOT taken
                                   ORDER BY seq) AS rn FROM s),
d AS (SELECT *, coalesce(static, CASE WHEN taken OR rn <> 1 THEN 'email already registered' END) AS why FROM v),
top AS (SELECT coalesce(max(user_id), 0) AS m FROM users),
a AS (SELECT d.seq, top.m + row_number() OVER (ORDER BY d.seq) AS new_id FROM d CROSS JOIN top WHERE d.why IS NULL)
SELECT d.seq, CASE WHEN d.why IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, d.why AS reject_reason,
       a.new_id::BIGINT AS user_id, CASE WHEN d.why IS NULL THEN d.name END AS name, CASE WHEN d.why IS NULL THEN d.email END AS email, CASE WHEN d.why IS NULL THEN (CASE WHEN d.role IS NULL OR d.role = '' THEN 'user' ELSE lower(trim(d.role)) END) END AS role, CASE WHEN d.why IS NULL THEN d.event_time END AS created_at
FROM d LEFT JOIN a ON a.seq = d.seq
