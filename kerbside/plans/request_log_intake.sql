-- Per known kind and channel: requests, seq range, time range, and requests earlier than some earlier-seq request.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests ORDER BY seq),
o AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM r)
SELECT lower(trim(kind)) AS kind, lower(trim(channel)) AS channel, count(DISTINCT seq)::BIGINT AS requests,
       min(seq) AS first_seq, max(seq) AS last_seq, min(event_time) AS earliest_time,
       max(event_time) AS latest_time, (count(*) FILTER (WHERE event_time < pm))::BIGINT AS out_of_order
FROM o
WHERE lower(trim(kind)) IN ('entry', 'exit', 'book', 'cancel', 'settle', 'pay_fine', 'issue_fine',
                            'register_user', 'add_vehicle', 'add_slot', 'rate_insert', 'rate_update',
                            'rate_delete', 'delete_user', 'delete_vehicle', 'delete_slot')
  AND event_time IS NOT NULL
GROUP BY 1, 2
