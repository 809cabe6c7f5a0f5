SELECT snapshot_id, monitor_id, total_events,
       total_events - lag(total_events) OVER run AS delta,
       (epoch_us(taken_at) - lag(epoch_us(taken_at)) OVER run) / 1e6 AS elapsed_seconds,
       delta / nullif(elapsed_seconds, 0) AS events_per_second
FROM monitor_snapshots
WHERE total_events IS NOT NULL
WINDOW run AS (PARTITION BY monitor_id ORDER BY taken_at, snapshot_id)
