-- Brute force: for every (username, event time), fold only the changes committed by then of
-- the ids that ever carried that username, and take the live holder with the highest (seq, id).
WITH ev AS (
  SELECT DISTINCT username, eventTime FROM mall_events WHERE username IS NOT NULL AND eventTime IS NOT NULL
), carriers AS (
  SELECT DISTINCT "after".username AS uname, "after".id AS cid FROM member_changes WHERE "after".username IS NOT NULL
), keyed AS (
  SELECT *, CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS mid FROM member_changes
), visible AS (
  SELECT ev.username, ev.eventTime, k.mid, k.seq, k.op, k."after"
  FROM ev JOIN carriers c ON c.uname = ev.username JOIN keyed k ON k.mid = c.cid AND k.ts_ms <= ev.eventTime
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY username, eventTime, mid ORDER BY seq DESC) AS rn FROM visible
), holders AS (
  SELECT *, row_number() OVER (PARTITION BY username, eventTime ORDER BY seq DESC, mid DESC) AS r2
  FROM latest WHERE rn = 1 AND op <> 'd' AND "after".username = username
)
SELECT e.username, e.eventTime, e.eventId, h."after".id AS user_id, h."after".city AS register_city,
       h."after".job AS register_job, h."after".status AS user_status
FROM mall_events e
LEFT JOIN (SELECT * FROM holders WHERE r2 = 1) h ON e.username = h.username AND e.eventTime = h.eventTime
