WITH sizes AS (
    SELECT client_id, count(DISTINCT event_id) AS size
    FROM events_log
    WHERE batch_id IS NOT NULL
    GROUP BY client_id, batch_id
)
SELECT client_id, count(*) AS requests, count(*) FILTER (size = 1) AS single_requests,
       sum(size)::BIGINT AS events, avg(size) AS avg_batch_size, max(size) AS max_batch_size,
       100 * sum(size - 1) / sum(size) AS saved_percent, avg(size) < 5 AS inefficient
FROM sizes
GROUP BY ALL
