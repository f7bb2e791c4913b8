-- Brute force: look every username up at its four attempts and once more at the end of the change
-- log; events found only at the end are repaired, with the profile found then.
WITH tries AS (
  SELECT DISTINCT username, ingest_ts, k, CASE WHEN k < 4 THEN epoch_us(ingest_ts) // 1000 + 5000 * k END AS instant
  FROM keyed_events CROSS JOIN range(5) AS t(k) WHERE username IS NOT NULL
), carriers AS (
  SELECT DISTINCT "after".username AS uname, "after".id AS cid FROM member_changes WHERE "after".username IS NOT NULL
), keyed AS (
  SELECT *, CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS mid FROM member_changes
), latest AS (
  SELECT t.username, t.ingest_ts, t.k, c.mid, c.seq, c.op, c."after" AS m
  FROM tries t JOIN carriers ON uname = t.username JOIN keyed c ON c.mid = cid AND (t.instant IS NULL OR c.ts_ms <= t.instant)
  QUALIFY row_number() OVER (PARTITION BY t.username, t.ingest_ts, t.k, c.mid ORDER BY c.seq DESC) = 1
), holders AS (
  SELECT * FROM latest WHERE op <> 'd' AND m.username = username
  QUALIFY row_number() OVER (PARTITION BY username, ingest_ts, k ORDER BY seq DESC, mid DESC) = 1
), late AS (
  SELECT username, ingest_ts, any_value(m) AS m FROM holders GROUP BY username, ingest_ts HAVING min(k) = 4
)
SELECT kafka_partition, kafka_offset, CAST(make_timestamp(eventTime * 1000) AS DATE) AS dt, e.username, m.id AS user_id,
       m.phone AS register_phone, m.status AS user_status, m.create_time AS register_time, m.gender AS register_gender,
       m.birthday AS register_birthday, m.province AS register_province, m.city AS register_city, m.job AS register_job,
       m.source_type AS register_source_type
FROM keyed_events e JOIN late l ON e.username = l.username AND e.ingest_ts = l.ingest_ts
