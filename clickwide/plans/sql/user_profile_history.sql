-- Validity intervals of every member profile version.
WITH dedup AS (
  SELECT seq, count(*) AS deliveries, any_value(op) AS op, any_value(ts_ms) AS ts_ms,
         any_value("before") AS "before", any_value("after") AS "after"
  FROM member_changes GROUP BY seq
), keyed AS (
  SELECT *, CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS id FROM dedup
), nxt AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY seq) AS valid_to_ms FROM keyed)
SELECT seq, id, "after".username AS username, "after".phone AS phone, "after".status AS status,
       "after".create_time AS create_time, "after".gender AS gender, "after".birthday AS birthday,
       "after".province AS province, "after".city AS city, "after".job AS job, "after".source_type AS source_type,
       ts_ms AS valid_from_ms, valid_to_ms, valid_to_ms IS NULL AS is_current
FROM nxt WHERE op IN ('r', 'c', 'u')
