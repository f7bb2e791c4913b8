-- Per username, sessions closed by a gap of 30 minutes or more.
WITH e AS (
  SELECT username, eventTime,
         CASE WHEN eventTime - lag(eventTime) OVER (PARTITION BY username ORDER BY eventTime) < 1800000 THEN 0 ELSE 1 END AS new
  FROM mall_events WHERE username IS NOT NULL AND eventTime IS NOT NULL
), s AS (SELECT *, sum(new) OVER (PARTITION BY username ORDER BY eventTime ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT username, min(eventTime) AS session_start, max(eventTime) AS session_end, count(*) AS events
FROM s GROUP BY username, sid
