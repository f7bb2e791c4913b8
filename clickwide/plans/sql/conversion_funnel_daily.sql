-- Per day and funnel step, users with steps 1..k in non-decreasing event time.
WITH e AS (
  SELECT username, eventId, eventTime, (DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER)) AS dt FROM mall_events
  WHERE eventTime IS NOT NULL AND username IS NOT NULL
), days AS (SELECT DISTINCT dt FROM e), r1 AS (SELECT dt, username, min(eventTime) AS t FROM e WHERE eventId = 'pageView' GROUP BY ALL), r2 AS (
  SELECT e.dt, e.username, min(e.eventTime) AS t FROM e JOIN r1 r ON e.dt = r.dt AND e.username = r.username
  WHERE e.eventId = 'itemClick' AND e.eventTime >= r.t GROUP BY ALL), r3 AS (
  SELECT e.dt, e.username, min(e.eventTime) AS t FROM e JOIN r2 r ON e.dt = r.dt AND e.username = r.username
  WHERE e.eventId = 'addCart' AND e.eventTime >= r.t GROUP BY ALL), r4 AS (
  SELECT e.dt, e.username, min(e.eventTime) AS t FROM e JOIN r3 r ON e.dt = r.dt AND e.username = r.username
  WHERE e.eventId = 'submitOrder' AND e.eventTime >= r.t GROUP BY ALL), r5 AS (
  SELECT e.dt, e.username, min(e.eventTime) AS t FROM e JOIN r4 r ON e.dt = r.dt AND e.username = r.username
  WHERE e.eventId = 'pay' AND e.eventTime >= r.t GROUP BY ALL), counts AS (
  SELECT dt, 1 AS step, count(*) AS users FROM r1 GROUP BY dt
  UNION ALL SELECT dt, 2 AS step, count(*) AS users FROM r2 GROUP BY dt
  UNION ALL SELECT dt, 3 AS step, count(*) AS users FROM r3 GROUP BY dt
  UNION ALL SELECT dt, 4 AS step, count(*) AS users FROM r4 GROUP BY dt
  UNION ALL SELECT dt, 5 AS step, count(*) AS users FROM r5 GROUP BY dt
), grid AS (SELECT dt, unnest([1, 2, 3, 4, 5]) AS step FROM days)
SELECT g.dt, CAST(g.step AS INTEGER) AS step,
       ['pageView', 'itemClick', 'addCart', 'submitOrder', 'pay'][g.step] AS event_id, coalesce(c.users, 0) AS users
FROM grid g LEFT JOIN counts c ON c.dt = g.dt AND c.step = g.step
