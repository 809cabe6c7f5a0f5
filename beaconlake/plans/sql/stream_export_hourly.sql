SELECT client_id, date_trunc('hour', created_at::TIMESTAMP) AS hour, count(*) AS event_count,
       min(created_at)::TIMESTAMP AS range_start, max(created_at)::TIMESTAMP AS range_end
FROM events_log
WHERE processed_at IS NULL AND created_at < TIMESTAMPTZ '2025-03-20 15:00:00+00'
GROUP BY ALL
