-- Event days in UTC and in the mall's zone (UTC+8 all year).
SELECT (DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER)) AS dt_utc, (DATE '1970-01-01' + CAST(floor((eventTime + 28800000) / 86400000) AS INTEGER)) AS dt_local, count(*) AS events
FROM mall_events WHERE eventTime IS NOT NULL GROUP BY ALL
