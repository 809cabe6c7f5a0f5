WITH queue AS (
    SELECT id, event_id, created_at::TIMESTAMP AS stored_at,
           row_number() OVER (ORDER BY created_at NULLS LAST, id) - 1 AS ahead
    FROM events_log
    WHERE processed_at IS NULL
)
SELECT id, event_id, ahead // 10000 + 1 AS export_no, (ahead % 10000 + 1)::INT AS position,
       count(*) OVER same_export AS event_count,
       min(stored_at) OVER same_export AS range_start,
       max(stored_at) OVER same_export AS range_end
FROM queue
WINDOW same_export AS (PARTITION BY ahead // 10000)
