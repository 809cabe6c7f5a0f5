SELECT client_id, date_trunc('hour', created_at::TIMESTAMP) AS hour, count(*) AS events
FROM events_log
WHERE created_at IS NOT NULL
GROUP BY ALL
ORDER BY hour DESC, client_id NULLS LAST
LIMIT 20
