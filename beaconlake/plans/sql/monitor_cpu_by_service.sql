WITH parsed AS (
    SELECT monitor_id,
           CASE WHEN c.name ILIKE '%fastapi%' THEN 'api'
                WHEN c.name ILIKE '%postgres%' THEN 'database' END AS service,
           TRY_CAST(rtrim(c.cpu_percent, '%') AS DOUBLE) AS cpu
    FROM (SELECT monitor_id, unnest(containers) AS c FROM monitor_snapshots)
    WHERE regexp_full_match(rtrim(c.cpu_percent, '%'), '[0-9]+(\.[0-9]+)?')
)
SELECT monitor_id, service, count(*) AS readings, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu,
       coalesce(stddev_samp(cpu), 0) AS stdev_cpu
FROM parsed
WHERE service IS NOT NULL
GROUP BY ALL
