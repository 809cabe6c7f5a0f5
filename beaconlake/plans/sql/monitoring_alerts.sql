WITH days AS (
    SELECT created_at::DATE AS day FROM events_log WHERE created_at IS NOT NULL
    UNION
    SELECT logged_at::DATE FROM service_logs
), measured AS (
    SELECT day, 'insert_failures' AS alert,
           (SELECT avg(CASE WHEN message LIKE '%Database error%' THEN 100
                            WHEN message LIKE '%Bulk inserted%' THEN 0 END)
            FROM service_logs WHERE logged_at::DATE = day) AS value
    FROM days
    UNION ALL
    SELECT day, 'attribution_failures',
           (SELECT avg(if(NOT regexp_matches(client_id, '^(unknown|unauthorized|error)_'), 0, 100))
            FROM events_log WHERE created_at::DATE = day)
    FROM days
    UNION ALL
    SELECT day, 'pool_exhaustion',
           (SELECT count(*) FROM service_logs
            WHERE logged_at::DATE = day AND message ILIKE '%pool exhausted%')
    FROM days
    UNION ALL
    SELECT day, 'export_lag',
           (SELECT max(epoch_us(coalesce(processed_at, TIMESTAMPTZ '2025-03-20 15:00:00+00'))
                       - epoch_us(created_at)) / 3.6e9
            FROM events_log WHERE created_at::DATE = day)
    FROM days
    UNION ALL
    SELECT day, 'small_batches',
           (SELECT avg(TRY_CAST(regexp_extract(
                message, 'Processing batch with ([0-9]{1,9}) individual events', 1) AS INT))
            FROM service_logs WHERE logged_at::DATE = day)
    FROM days
)
SELECT day, alert, value,
       coalesce(CASE alert WHEN 'attribution_failures' THEN value > 0.1
                           WHEN 'pool_exhaustion' THEN value > 0
                           WHEN 'small_batches' THEN value < 5
                           ELSE value > 1 END, false) AS firing
FROM measured
