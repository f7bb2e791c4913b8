-- Events per one-minute event-time window and event type.
SELECT to_timestamp((eventTime // 60000) * 60) AS window_start, eventId, count(*) AS events
FROM mall_events WHERE eventTime IS NOT NULL GROUP BY ALL
