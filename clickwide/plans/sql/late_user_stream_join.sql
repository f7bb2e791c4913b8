-- Brute force: an event looks at its time of receipt and at each later commit within a day that
-- concerns an id that ever carried its username; the first instant with a live holder wins.
WITH ev AS (
  SELECT DISTINCT username, epoch_us(ingest_ts) // 1000 AS received FROM keyed_events WHERE username IS NOT NULL
), carriers AS (
  SELECT DISTINCT "after".username AS uname, "after".id AS cid FROM member_changes WHERE "after".username IS NOT NULL
), keyed AS (
  SELECT DISTINCT seq, op, ts_ms, CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS mid, "after".username AS name
  FROM member_changes
), instants AS (
  SELECT username, received, received AS instant FROM ev
  UNION
  SELECT ev.username, received, ts_ms FROM ev JOIN carriers ON uname = username JOIN keyed ON mid = cid
  WHERE ts_ms > received AND ts_ms <= received + 86400000
), latest AS (
  SELECT i.username, received, instant, mid, max_by(struct_pack(seq := seq, op := op, name := name), seq) AS s
  FROM instants i JOIN carriers ON uname = i.username JOIN keyed ON mid = cid AND ts_ms <= instant
  GROUP BY i.username, received, instant, mid
), firsts AS (
  SELECT username, received, instant, mid FROM latest WHERE s.op <> 'd' AND s.name = username
  QUALIFY row_number() OVER (PARTITION BY username, received ORDER BY instant, s.seq DESC, mid DESC) = 1
)
SELECT kafka_partition, kafka_offset, e.username, f.mid AS user_id, f.instant - f.received AS waited_ms
FROM keyed_events e LEFT JOIN firsts f ON e.username = f.username AND epoch_us(e.ingest_ts) // 1000 = f.received
