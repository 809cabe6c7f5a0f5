WITH sizes AS (
    SELECT TRY_CAST(regexp_extract(message, 'Processing batch with ([0-9]{1,9}) individual events',
                                   1) AS INT) AS child_events
    FROM service_logs
)
SELECT child_events, child_events + 1 AS batch_size, count(*) AS batches,
       100 * count(*) / sum(count(*)) OVER () AS percent
FROM sizes
WHERE child_events IS NOT NULL
GROUP BY child_events
