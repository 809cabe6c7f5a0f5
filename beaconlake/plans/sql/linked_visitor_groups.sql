WITH RECURSIVE sightings AS (
    SELECT DISTINCT client_id, session_id, visitor_id
    FROM events_log
    WHERE client_id IS NOT NULL AND visitor_id NOT IN ('', 'undefined')
), reachable(client_id, visitor_id, other) AS (
    SELECT client_id, visitor_id, visitor_id FROM sightings
    UNION
    SELECT r.client_id, r.visitor_id, b.visitor_id
    FROM reachable r
    JOIN sightings a ON a.client_id = r.client_id AND a.visitor_id = r.other
    JOIN sightings b ON b.client_id = a.client_id AND b.session_id = a.session_id
    WHERE a.session_id NOT IN ('', 'undefined')
)
SELECT client_id, visitor_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY client_id, visitor_id
