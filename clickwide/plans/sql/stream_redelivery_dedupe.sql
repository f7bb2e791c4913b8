-- One row of every group of identical events.
SELECT DISTINCT ON (username, session_id, eventId, eventTime, lat, lng, release_channel, device_type,
                    map_entries(properties), ingest_ts) *
FROM mall_events
