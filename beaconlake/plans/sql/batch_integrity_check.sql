WITH batches AS (
    SELECT batch_id, count(*) AS stored_rows, count(DISTINCT event_id) AS distinct_events,
           first(raw_event_data ORDER BY id) FILTER (event_type = 'batch') AS wrapper
    FROM events_log
    WHERE batch_id IS NOT NULL
    GROUP BY ALL
)
SELECT batch_id, stored_rows, distinct_events,
       1 + coalesce(json_array_length(wrapper, '$.events'), 0)::BIGINT AS expected_rows,
       CASE WHEN wrapper IS NULL AND distinct_events > 1 THEN 'no_wrapper'
            WHEN distinct_events < expected_rows THEN 'missing_rows'
            WHEN stored_rows > expected_rows THEN 'extra_rows'
            ELSE 'complete' END AS status
FROM batches
