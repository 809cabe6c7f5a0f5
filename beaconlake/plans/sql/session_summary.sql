SELECT client_id, session_id, count(*) AS events,
       count(*) FILTER (event_type = 'pageview') AS pageviews,
       count(DISTINCT visitor_id) AS visitors,
       min(event_ts)::TIMESTAMP AS started_at, max(event_ts)::TIMESTAMP AS ended_at,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration_seconds,
       first(path ORDER BY event_ts, id) AS entry_path,
       last(path ORDER BY event_ts, id) AS exit_path
FROM events_log
WHERE event_type <> 'batch' AND session_id IS NOT NULL
GROUP BY ALL
