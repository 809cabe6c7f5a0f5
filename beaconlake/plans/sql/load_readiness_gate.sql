SELECT step_id, run_id, 100 * count(*) FILTER (http_status = 200) / count(*) AS success_percent,
       if(duration_seconds > 0,
          coalesce(sum(batch_size) FILTER (http_status = 200), 0) / duration_seconds, 0)
           AS actual_eps,
       coalesce(avg(response_ms) FILTER (http_status = 200), 0) AS avg_ms,
       success_percent >= 99 AS success_ok, actual_eps >= 5.5 AS throughput_ok,
       avg_ms <= 100 AS latency_ok, success_ok AND throughput_ok AND latency_ok AS ready
FROM load_steps LEFT JOIN load_requests USING (step_id)
WHERE test_kind = 'phased' AND target_eps = 6
GROUP BY step_id, run_id, duration_seconds
