WITH periods AS (
    SELECT collector, message LIKE '%Database error%' AS failed,
           time_bucket(INTERVAL 15 MINUTE, logged_at::TIMESTAMP)
               - to_minutes(unnest([0, 15, 30, 45])) AS period_start
    FROM service_logs
    WHERE message LIKE '%Database error%' OR message LIKE '%Bulk inserted%'
)
SELECT collector, period_start, count(*) AS attempts, count(*) FILTER (failed) AS failures,
       100 * failures / attempts AS failure_percent, 100 * failures > attempts AS firing
FROM periods
GROUP BY collector, period_start
