WITH per_worker AS (
    SELECT step_id, count(*) AS requests, count(*) FILTER (http_status = 200) AS successes,
           avg(response_ms) FILTER (http_status = 200) AS mean_ms
    FROM load_requests
    GROUP BY step_id, worker
)
SELECT step_id, count(*) AS workers,
       coalesce(avg(mean_ms) FILTER (mean_ms > 0), 0) AS avg_worker_ms,
       coalesce(max(mean_ms) FILTER (mean_ms > 0), 0) AS slowest_worker_ms,
       100 * sum(successes) / sum(requests) AS success_percent,
       success_percent < 95 OR avg_worker_ms > 1000 AS limit_reached
FROM per_worker
GROUP BY step_id
