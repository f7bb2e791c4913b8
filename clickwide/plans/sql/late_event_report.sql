-- Per UTC hour of arrival: late, ahead and NULL-time events and the largest lag.
WITH e AS (SELECT *, epoch_us(ingest_ts) // 1000 AS ing_ms FROM mall_events)
SELECT to_timestamp((ing_ms // 3600000) * 3600) AS hour, count(*) AS events,
       count(*) FILTER (WHERE eventTime IS NULL) AS null_time,
       count(*) FILTER (WHERE ing_ms - eventTime > 5000) AS late,
       count(*) FILTER (WHERE ing_ms - eventTime < 0) AS ahead,
       max(ing_ms - eventTime) AS max_lag_ms
FROM e GROUP BY 1
