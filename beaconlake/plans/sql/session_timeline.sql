SELECT id, client_id, session_id, row_number() OVER visit AS position, event_type,
       lag(event_type) OVER visit AS previous_type,
       (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER visit) / 1e6 AS gap_seconds
FROM events_log
WHERE event_type <> 'batch' AND session_id IS NOT NULL
WINDOW visit AS (PARTITION BY client_id, session_id ORDER BY event_ts, id)
