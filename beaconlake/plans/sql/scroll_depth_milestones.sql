WITH scrolls AS (
    SELECT *, TRY_CAST(raw_event_data ->> '$.eventData.depth' AS DOUBLE) AS depth
    FROM events_log
    WHERE event_type = 'scroll' AND session_id IS NOT NULL
      AND json_type(raw_event_data, '$.eventData.depth') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), deepest AS (
    SELECT client_id, site_id, path, session_id, max(depth) AS reached
    FROM scrolls
    WHERE depth BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT client_id, site_id, path, count(*) AS sessions,
       count(*) FILTER (reached >= 25) AS reached_25, count(*) FILTER (reached >= 50) AS reached_50,
       count(*) FILTER (reached >= 75) AS reached_75,
       count(*) FILTER (reached >= 100) AS reached_100, avg(reached) AS avg_depth
FROM deepest
GROUP BY ALL
