WITH counted AS (
    SELECT step_id, count(*) AS requests, count(*) FILTER (http_status = 200) AS n,
           sum(batch_size) FILTER (http_status = 200) AS events,
           list(response_ms ORDER BY response_ms) FILTER (http_status = 200) AS ms,
           19 * (n + 1) // 20 AS below, 19 * (n + 1) % 20 / 20 AS fraction
    FROM load_requests
    GROUP BY step_id
), steps AS (
    SELECT *, coalesce(100 * n / requests, 0) AS success,
           success >= if(test_kind = 'threaded', 98, 95) AS reliable,
           if(duration_seconds > 0 AND n > 0, events / duration_seconds, 0) AS rate,
           if(n < 20, ms[-1], ms[below] + fraction * (ms[below + 1] - ms[below])) AS p95
    FROM load_steps LEFT JOIN counted USING (step_id)
)
SELECT run_id, count(*) AS step_count, coalesce(sum(events), 0)::BIGINT AS total_events,
       first(step_id ORDER BY reliable DESC, rate DESC, started_at, step_id) AS peak_step_id,
       coalesce(max(rate) FILTER (reliable), max(rate)) AS max_reliable_eps,
       first(target_eps ORDER BY started_at, step_id) FILTER (success < 98 OR p95 > 200)
           AS degradation_eps,
       max(cpu_percent) AS max_cpu, max(memory_percent) AS max_memory
FROM steps
GROUP BY run_id
