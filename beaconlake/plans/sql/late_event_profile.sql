WITH delays AS (
    SELECT client_id, (epoch_us(created_at) - epoch_us(event_ts)) / 1e6 AS delay FROM events_log
)
SELECT client_id,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'future'
            WHEN delay < 60 THEN 'minute' WHEN delay < 3600 THEN 'hour'
            WHEN delay < 86400 THEN 'day' ELSE 'older' END AS band,
       count(*) AS events,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY client_id) AS percent,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY client_id, band
