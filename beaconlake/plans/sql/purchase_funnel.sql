WITH views AS (
    SELECT client_id, session_id, event_type, event_ts,
           min(event_ts) FILTER (event_type = 'pageview')
               OVER (PARTITION BY client_id, session_id) AS viewed_at
    FROM events_log
    WHERE session_id IS NOT NULL
), carts AS (
    SELECT *, min(event_ts) FILTER (event_type = 'add_to_cart' AND event_ts >= viewed_at)
                  OVER (PARTITION BY client_id, session_id) AS carted_at
    FROM views
    WHERE viewed_at IS NOT NULL
)
SELECT client_id, count(DISTINCT session_id) AS viewed,
       count(DISTINCT session_id) FILTER (carted_at IS NOT NULL) AS carted,
       count(DISTINCT session_id) FILTER (event_type = 'purchase' AND event_ts >= carted_at)
           AS purchased,
       100 * purchased / viewed AS conversion_percent
FROM carts
GROUP BY client_id
