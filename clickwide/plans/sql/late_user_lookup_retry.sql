-- Brute force: attempt k looks at ingest time + 5k seconds; fold only the changes committed by
-- then of the ids that ever carried the username; the first attempt with a live holder wins.
WITH ev0 AS (
  SELECT DISTINCT username, ingest_ts FROM mall_events WHERE username IS NOT NULL
), ev AS (
  SELECT username, ingest_ts, k, epoch_us(ingest_ts) // 1000 + 5000 * k AS at FROM ev0 CROSS JOIN range(4) AS t(k)
), carriers AS (
  SELECT DISTINCT "after".username AS uname, "after".id AS cid FROM member_changes WHERE "after".username IS NOT NULL
), keyed AS (
  SELECT *, CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS mid FROM member_changes
), visible AS (
  SELECT ev.username, ev.ingest_ts, ev.k, k.mid, k.seq, k.op, k."after"
  FROM ev JOIN carriers c ON c.uname = ev.username JOIN keyed k ON k.mid = c.cid AND k.ts_ms <= ev.at
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY username, ingest_ts, k, mid ORDER BY seq DESC) AS rn FROM visible
), holders AS (
  SELECT *, row_number() OVER (PARTITION BY username, ingest_ts, k ORDER BY seq DESC, mid DESC) AS r2
  FROM latest WHERE rn = 1 AND op <> 'd' AND "after".username = username
), firsts AS (
  SELECT username, ingest_ts, CAST(min(k) AS INTEGER) AS attempt, arg_min("after".id, k) AS user_id
  FROM holders WHERE r2 = 1 GROUP BY username, ingest_ts
)
SELECT e.username, e.eventTime, e.ingest_ts, f.attempt, f.user_id
FROM mall_events e LEFT JOIN firsts f ON e.username = f.username AND e.ingest_ts = f.ingest_ts
