-- Slots held by two or more sessions at one instant, by a sweep over entries and exits.
WITH s AS (SELECT DISTINCT record_id, slot_id, entry_time, exit_time FROM parking_records
           WHERE exit_time IS NULL OR exit_time > entry_time),
ev AS (SELECT slot_id, entry_time AS t, 1 AS d FROM s
       UNION ALL SELECT slot_id, exit_time, -1 FROM s WHERE exit_time IS NOT NULL),
run AS (SELECT slot_id, sum(d) OVER (PARTITION BY slot_id ORDER BY t, d ROWS UNBOUNDED PRECEDING) AS c FROM ev),
m AS (SELECT slot_id, max(c) AS mc FROM run GROUP BY slot_id),
c AS (SELECT slot_id, count(*) AS n, count(*) FILTER (WHERE exit_time IS NULL) AS o FROM s GROUP BY slot_id)
SELECT c.slot_id, c.n::BIGINT AS sessions, c.o::BIGINT AS open_sessions, m.mc::BIGINT AS max_concurrent
FROM c JOIN m ON m.slot_id = c.slot_id WHERE m.mc >= 2
