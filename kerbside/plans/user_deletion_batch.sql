-- Deleted users and how many vehicles, bookings and fines each deletion clears.
WITH ids AS (SELECT DISTINCT user_id FROM api_requests
             WHERE lower(trim(kind)) = 'delete_user' AND user_id IS NOT NULL
               AND user_id IN (SELECT user_id FROM users))
SELECT i.user_id,
       (SELECT count(*) FROM vehicles v WHERE v.user_id = i.user_id)::BIGINT AS vehicles_cleared,
       (SELECT count(*) FROM reservations r WHERE r.user_id = i.user_id)::BIGINT AS reservations_cleared,
       (SELECT count(*) FROM fines f WHERE f.user_id = i.user_id)::BIGINT AS fines_cleared
FROM ids i
