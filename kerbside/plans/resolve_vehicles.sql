-- The vehicle each booking request means: by plate, stored or created by an earlier request, else by id.
WITH r AS (
    SELECT DISTINCT seq, slot_id, user_id, start_time, end_time, vehicle_id, lower(rtrim(nullif(new_vehicle.plate_number, ''))) AS plate,
           coalesce(length(new_vehicle.plate_number), 0) > 15 OR coalesce(length(new_vehicle.vehicle_type), 0) > 20
           OR coalesce(length(new_vehicle.owner_name), 0) > 50 OR coalesce(length(new_vehicle.phone), 0) > 15 AS unfit
    FROM api_requests WHERE lower(trim(kind)) = 'book'),
held AS (SELECT lower(rtrim(plate_number)) AS plate, min(vehicle_id) AS held_id, arg_min(coalesce(user_id, -1), vehicle_id) AS held_user FROM vehicles GROUP BY 1),
j AS (
    SELECT r.*, held_id, held_user,
           slot_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND user_id IN (SELECT user_id FROM users) AS valid
    FROM r LEFT JOIN held USING (plate)),
made AS (
    SELECT plate, min(seq) AS made_seq, arg_min(user_id, seq) AS made_user FROM j
    WHERE valid AND plate IS NOT NULL AND held_id IS NULL AND NOT unfit GROUP BY plate),
ids AS (SELECT *, (SELECT coalesce(max(vehicle_id), 0) FROM vehicles) + row_number() OVER (ORDER BY made_seq) AS made_id FROM made),
d AS (
    SELECT seq, CASE
        WHEN valid IS NOT TRUE THEN 'rejected'
        WHEN plate IS NULL THEN CASE WHEN vehicle_id IN (SELECT vehicle_id FROM vehicles) THEN 'found' ELSE 'rejected' END
        WHEN held_id IS NOT NULL THEN CASE WHEN held_user IN (-1, user_id) THEN 'found' ELSE 'rejected' END
        WHEN seq = made_seq THEN 'created'
        WHEN seq > made_seq AND user_id = made_user THEN 'found' ELSE 'rejected' END AS outcome,
        CASE WHEN plate IS NULL THEN vehicle_id ELSE coalesce(held_id, made_id) END AS id
    FROM j LEFT JOIN ids USING (plate))
SELECT seq, outcome, CASE WHEN outcome <> 'rejected' THEN id END::BIGINT AS vehicle_id FROM d
