-- The rate card after applying inserts, reprices and deletes one by one in seq order.
WITH RECURSIVE reqs AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, *
  FROM (SELECT DISTINCT seq, lower(trim(kind)) AS op, rate_id, vehicle_type, price_per_hour FROM api_requests
        WHERE lower(trim(kind)) IN ('rate_insert', 'rate_update', 'rate_delete'))
),
top AS (SELECT coalesce(max(rate_id), 0) AS m FROM rates),
st(i, card, n) AS (
  SELECT 0::BIGINT,
         (SELECT coalesce(list({'id': rate_id, 'type': vehicle_type, 'price': price_per_hour::DECIMAL(8,2)}),
                          []) FROM rates),
         0::BIGINT
  UNION ALL
  SELECT st.i + 1,
         CASE
           WHEN q.op = 'rate_insert' AND q.vehicle_type IS NOT NULL AND trim(q.vehicle_type) <> ''
                AND length(trim(q.vehicle_type)) <= 20 AND q.price_per_hour > 0
                AND len(list_filter(st.card, lambda x: lower(trim(x.type)) = lower(trim(q.vehicle_type)))) = 0
             THEN list_append(st.card, {'id': (SELECT m FROM top) + st.n + 1, 'type': trim(q.vehicle_type),
                                        'price': q.price_per_hour::DECIMAL(8,2)})
           WHEN q.op = 'rate_update' AND q.price_per_hour > 0
                AND len(list_filter(st.card, lambda x: x.id = q.rate_id)) > 0
             THEN list_transform(st.card, lambda x: CASE WHEN x.id = q.rate_id
                                                    THEN {'id': x.id, 'type': x.type,
                                                          'price': q.price_per_hour::DECIMAL(8,2)}
                                                    ELSE x END)
           WHEN q.op = 'rate_delete' THEN list_filter(st.card, lambda x: x.id IS DISTINCT FROM q.rate_id)
           ELSE st.card
         END,
         st.n + CASE WHEN q.op = 'rate_insert' AND q.vehicle_type IS NOT NULL AND trim(q.vehicle_type) <> ''
                          AND length(trim(q.vehicle_type)) <= 20 AND q.price_per_hour > 0
                          AND len(list_filter(st.card, lambda x: lower(trim(x.type)) = lower(trim(q.vehicle_type)))) = 0
                     THEN 1 ELSE 0 END
  FROM st JOIN reqs q ON q.i = st.i + 1
),
final AS (SELECT unnest(card) AS r FROM st WHERE i = (SELECT coalesce(max(i), 0) FROM reqs))
SELECT r.id::BIGINT AS rate_id, r.type AS vehicle_type, r.price::DECIMAL(8,2) AS price_per_hour FROM final
