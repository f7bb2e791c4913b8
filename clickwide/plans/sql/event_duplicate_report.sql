-- Groups of identical event rows with more than one copy.
SELECT username, session_id, eventId, eventTime, ingest_ts, count(*) AS copies
FROM mall_events
GROUP BY username, session_id, eventId, eventTime, lat, lng, release_channel, device_type,
         map_entries(properties), ingest_ts
HAVING count(*) > 1
