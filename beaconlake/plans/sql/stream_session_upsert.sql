SELECT client_id, session_id, count(*) AS events,
       min(event_ts)::TIMESTAMP AS started_at, max(event_ts)::TIMESTAMP AS ended_at,
       last(path ORDER BY event_ts, id) AS last_path, bool_or(event_type = 'purchase') AS purchased
FROM events_log
WHERE event_type <> 'batch' AND session_id IS NOT NULL
GROUP BY ALL
