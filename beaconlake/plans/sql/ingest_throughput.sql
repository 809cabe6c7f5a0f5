WITH busy AS (
    SELECT date_trunc('minute', created_at::TIMESTAMP) AS minute, count(*) AS n
    FROM events_log
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), clock AS (
    SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
    FROM busy
    GROUP BY busy.minute::DATE
), series AS (
    SELECT minute, coalesce(n, 0) AS n FROM clock LEFT JOIN busy USING (minute)
)
SELECT minute::DATE AS day, sum(n)::BIGINT AS events, count(*) AS minutes,
       avg(n) AS events_per_minute, avg(n) / 60 AS events_per_second,
       coalesce(stddev_samp(n), 0) AS stdev_per_minute,
       max(n) AS peak_events, first(minute ORDER BY n DESC, minute) AS peak_minute
FROM series
GROUP BY ALL
