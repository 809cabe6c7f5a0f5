WITH kept AS (
    SELECT *, (processed_at IS NULL
               AND created_at < TIMESTAMPTZ '2025-02-18 15:00:00+00') IS TRUE AS archived
    FROM events_log
    WHERE processed_at IS NULL OR processed_at >= TIMESTAMPTZ '2025-03-13 15:00:00+00'
)
SELECT id, event_id, client_id, created_at::TIMESTAMP AS created_at,
       if(archived, TIMESTAMPTZ '2025-03-20 15:00:00+00', processed_at)::TIMESTAMP AS processed_at,
       archived
FROM kept
