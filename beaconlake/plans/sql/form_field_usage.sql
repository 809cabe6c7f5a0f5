WITH forms AS (
    SELECT id, client_id, session_id, event_type = 'form_submit' AS submit,
           json_extract(raw_event_data, '$.eventData') AS data,
           if(json_type(data, '$.form_id') = 'VARCHAR', data ->> '$.form_id', NULL) AS form_id
    FROM events_log
    WHERE event_type IN ('form_focus', 'form_submit')
), named AS (
    SELECT *, unnest(if(submit, json_extract(data, '$.fields[*]'),
                        [json_extract(data, '$.field')])) AS name
    FROM forms
), uses AS (
    SELECT DISTINCT id, client_id, session_id, submit, form_id, name ->> '$' AS field,
           EXISTS (SELECT 1 FROM forms f
                   WHERE f.submit AND f.session_id = n.session_id
                     AND f.client_id IS NOT DISTINCT FROM n.client_id
                     AND f.form_id IS NOT DISTINCT FROM n.form_id) AS completed
    FROM named n
    WHERE json_type(name) = 'VARCHAR'
)
SELECT client_id, form_id, field,
       count(*) FILTER (NOT submit) AS focuses, count(*) FILTER (submit) AS submits,
       count(DISTINCT session_id) FILTER (NOT submit) AS focus_sessions,
       count(DISTINCT session_id) FILTER (NOT submit AND NOT completed) AS abandoned_sessions
FROM uses
GROUP BY ALL
