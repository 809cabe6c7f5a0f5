WITH RECURSIVE sightings AS (
    SELECT DISTINCT client_id, session_id, visitor_id
    FROM events_log
    WHERE visitor_id NOT IN ('', 'undefined') AND session_id NOT IN ('', 'undefined')
), reachable(ticket_id, client_id, other) AS (
    SELECT ticket_id, client_id, visitor_id FROM subject_requests
    UNION
    SELECT r.ticket_id, r.client_id, b.visitor_id
    FROM reachable r
    JOIN sightings a ON a.client_id = r.client_id AND a.visitor_id = r.other
    JOIN sightings b ON b.client_id = a.client_id AND b.session_id = a.session_id
)
SELECT t.ticket_id, t.kind, t.client_id, t.visitor_id,
       count(*) FILTER (e.visitor_id = t.visitor_id) AS own_events,
       count(DISTINCT e.visitor_id) FILTER (e.visitor_id <> t.visitor_id) AS linked_visitors,
       count(*) FILTER (e.visitor_id <> t.visitor_id) AS linked_events
FROM subject_requests t
JOIN reachable r ON r.ticket_id = t.ticket_id
LEFT JOIN events_log e ON e.client_id = r.client_id AND e.visitor_id = r.other
GROUP BY ALL
