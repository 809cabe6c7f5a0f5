WITH moments AS (
    SELECT run_id, count(*) AS points, avg(target_eps) AS mean_x, avg(response_ms) AS mean_y,
           count(DISTINCT response_ms) > 1 AS varies,
           if(varies, covar_pop(response_ms, target_eps) / var_pop(target_eps), 0) AS slope,
           corr(response_ms, target_eps) AS r
    FROM load_steps JOIN load_requests USING (step_id)
    WHERE http_status = 200
    GROUP BY run_id
    HAVING count(DISTINCT target_eps) > 1
)
SELECT run_id, points, mean_y - slope * mean_x AS intercept_ms, slope,
       if(varies, r * r, NULL) AS r_squared,
       if(slope > 0, (200 - intercept_ms) / slope, NULL) AS eps_at_200ms
FROM moments
