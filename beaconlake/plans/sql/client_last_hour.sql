SELECT client_id, count(*) AS events,
       min(created_at)::TIMESTAMP AS first_created, max(created_at)::TIMESTAMP AS last_created
FROM events_log
WHERE created_at > TIMESTAMPTZ '2025-03-20 14:00:00+00'
GROUP BY ALL
