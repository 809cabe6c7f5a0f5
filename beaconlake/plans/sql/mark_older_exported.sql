WITH checked AS (
    SELECT client_id, processed_at,
           (processed_at IS NULL AND created_at < TIMESTAMPTZ '2025-03-20 14:00:00+00'
            AND client_id IN (SELECT client_id FROM tenant_configs)) IS TRUE AS marked
    FROM events_log
)
SELECT client_id, count(*) FILTER (marked) AS newly_marked,
       count(processed_at) AS already_exported,
       count(*) FILTER (processed_at IS NULL AND NOT marked) AS still_pending,
       max(if(marked, TIMESTAMPTZ '2025-03-20 15:00:00+00', processed_at))::TIMESTAMP AS last_export
FROM checked
GROUP BY ALL
