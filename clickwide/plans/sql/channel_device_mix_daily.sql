-- Daily events and users per release channel and device type.
SELECT (DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER)) AS dt, release_channel, device_type, count(*) AS events, count(DISTINCT username) AS users
FROM mall_events WHERE eventTime IS NOT NULL GROUP BY ALL
