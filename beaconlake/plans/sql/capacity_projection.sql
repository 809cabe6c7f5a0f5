WITH steps AS (
    SELECT run_id,
           100 * count(*) FILTER (http_status = 200)
               >= if(test_kind = 'threaded', 98, 95) * count(*) AS reliable,
           if(duration_seconds > 0,
              coalesce(sum(batch_size) FILTER (http_status = 200), 0) / duration_seconds, 0) AS rate
    FROM load_steps LEFT JOIN load_requests USING (step_id)
    GROUP BY step_id, run_id, test_kind, duration_seconds
)
SELECT run_id, coalesce(max(rate) FILTER (reliable), max(rate)) AS max_reliable_eps,
       max_reliable_eps * 2592000 AS monthly_events,
       monthly_events / 1000 * 0.01 AS monthly_revenue,
       floor(max_reliable_eps / 6)::BIGINT AS clients_supported,
       3 * monthly_events AS production_events, 3 * monthly_revenue AS production_revenue
FROM steps
GROUP BY run_id
