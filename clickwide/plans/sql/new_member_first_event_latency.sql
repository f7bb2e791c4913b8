-- Members whose first change is an insert: insert time, first click, clicks before it.
WITH users AS (
  WITH state AS (
    WITH keyed AS (
      SELECT CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS mid, seq, op, "after"
      FROM member_changes
    ), ranked AS (
      SELECT *, row_number() OVER (PARTITION BY mid ORDER BY seq DESC) AS rn FROM keyed WHERE mid IS NOT NULL
    )
    SELECT "after".id AS id, "after".username AS username, "after".phone AS phone, "after".status AS status,
           "after".create_time AS create_time, "after".gender AS gender, "after".birthday AS birthday,
           "after".province AS province, "after".city AS city, "after".job AS job, "after".source_type AS source_type,
           seq AS last_seq, op AS last_op
    FROM ranked WHERE rn = 1 AND op <> 'd'
  ), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY last_seq DESC, id DESC) AS rn
    FROM state WHERE username IS NOT NULL
  )
  SELECT username, id, phone, status, create_time, gender, birthday, province, city, job, source_type
  FROM ranked WHERE rn = 1
), firsts AS (
  SELECT mid, op, ts_ms FROM (
    SELECT CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS mid, op, ts_ms,
           row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN "before".id ELSE "after".id END ORDER BY seq) AS rn
    FROM member_changes) x WHERE rn = 1 AND mid IS NOT NULL
), m AS (SELECT u.username, u.id, f.ts_ms AS insert_ts_ms FROM users u JOIN firsts f ON f.mid = u.id WHERE f.op = 'c')
SELECT m.username, m.id, m.insert_ts_ms, min(e.eventTime) AS first_event_time,
       count(e.username) FILTER (WHERE epoch_us(e.ingest_ts) // 1000 < m.insert_ts_ms) AS events_before_insert
FROM m LEFT JOIN mall_events e ON e.username = m.username GROUP BY m.username, m.id, m.insert_ts_ms
