-- Per session id: user, span, events and distinct pages.
SELECT session_id, min(username) AS username, count(DISTINCT username) AS users, count(*) AS events,
       min(eventTime) AS first_event_time, max(eventTime) AS last_event_time,
       max(eventTime) - min(eventTime) AS duration_ms, count(DISTINCT nullif(regexp_extract(properties['url'], '(?s)^.*/'), '')) AS pages
FROM mall_events WHERE session_id IS NOT NULL GROUP BY session_id
