-- Each positioned event beside the one before it of the same username.
WITH placed AS (
  SELECT * FROM keyed_events WHERE username IS NOT NULL AND eventTime IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
    AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
), pairs AS (
  SELECT *, lag(kafka_partition) OVER w AS prev_partition, lag(kafka_offset) OVER w AS prev_offset,
         lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0, eventTime - lag(eventTime) OVER w AS elapsed_ms
  FROM placed WINDOW w AS (PARTITION BY username ORDER BY eventTime, kafka_partition, kafka_offset)
), trips AS (
  SELECT *, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(lat - lat0) / 2), 2)
         + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lng - lng0) / 2), 2)))) AS distance_m
  FROM pairs WHERE prev_partition IS NOT NULL
)
SELECT kafka_partition, kafka_offset, username, prev_partition, prev_offset, distance_m, elapsed_ms
FROM trips WHERE distance_m >= 100000 AND distance_m > 250 * elapsed_ms / 1000
