WITH steps AS (
    SELECT step_id, run_id, target_eps, duration_seconds, count(r.sent_at) AS requests,
           count(*) FILTER (http_status = 200) AS n,
           coalesce(sum(batch_size) FILTER (http_status = 200), 0)::BIGINT AS total_events,
           list(response_ms ORDER BY response_ms) FILTER (http_status = 200) AS ms,
           19 * (n + 1) // 20 AS below, 19 * (n + 1) % 20 / 20 AS fraction
    FROM load_steps LEFT JOIN load_requests r USING (step_id)
    GROUP BY step_id, run_id, target_eps, duration_seconds
)
SELECT step_id, run_id, target_eps, n AS successes, requests - n AS failures,
       if(requests > 0, 100 * n / requests, 0) AS success_percent, total_events,
       if(duration_seconds > 0, total_events / duration_seconds, 0) AS actual_eps,
       if(n > 0, total_events / n, 0) AS avg_batch_size,
       coalesce(list_avg(ms), 0) AS avg_ms, coalesce(ms[-1], 0) AS max_ms,
       if(n < 20, max_ms, ms[below] + fraction * (ms[below + 1] - ms[below])) AS p95_ms
FROM steps
