-- Per username and UTC day: events, sessions, first and last event time.
SELECT username, (DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER)) AS dt, count(*) AS events, count(DISTINCT session_id) AS sessions,
       min(eventTime) AS first_event_time, max(eventTime) AS last_event_time
FROM mall_events WHERE username IS NOT NULL AND eventTime IS NOT NULL GROUP BY ALL
