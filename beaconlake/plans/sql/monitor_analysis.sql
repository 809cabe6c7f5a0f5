WITH counts AS (
    SELECT *, total_events - lag(total_events)
                  OVER (PARTITION BY monitor_id ORDER BY taken_at, snapshot_id) AS delta
    FROM monitor_snapshots
    WHERE total_events IS NOT NULL
), growth AS (
    SELECT monitor_id,
           last(total_events ORDER BY taken_at, snapshot_id)
               - first(total_events ORDER BY taken_at, snapshot_id) AS event_growth,
           event_growth / (count(*) / 2) AS events_per_minute,
           events_per_minute / 60 AS events_per_second,
           coalesce(stddev_samp(delta), 0) AS rate_stdev
    FROM counts
    GROUP BY monitor_id
    HAVING count(*) > 1
), responses AS (
    SELECT monitor_id, count(*) AS snapshots, avg(ms) AS avg_ms, min(ms) AS min_ms,
           max(ms) AS max_ms, if(count(ms) = 1, 0, stddev_samp(ms)) AS stdev_ms
    FROM (SELECT monitor_id, api_health.response_time_ms AS ms FROM monitor_snapshots)
    GROUP BY monitor_id
)
SELECT * FROM responses LEFT JOIN growth USING (monitor_id)
