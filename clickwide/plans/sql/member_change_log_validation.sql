-- Redelivered changes and changes inconsistent with the member's previous state.
WITH dedup AS (
  SELECT seq, count(*) AS deliveries, any_value(op) AS op, any_value(ts_ms) AS ts_ms,
         any_value("before") AS "before", any_value("after") AS "after"
  FROM member_changes GROUP BY seq
), keyed AS (
  SELECT *, CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS id FROM dedup
), prev AS (
  SELECT *, lag(op) OVER w AS prev_op, lag("after") OVER w AS prev_after, lag(seq) OVER w IS NOT NULL AS has_prev
  FROM keyed WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT seq, id, op, 'replayed' AS problem, deliveries FROM prev WHERE deliveries > 1
UNION ALL SELECT seq, id, op, 'no_prior_row', deliveries FROM prev
  WHERE op IN ('u', 'd') AND NOT (has_prev AND prev_op <> 'd')
UNION ALL SELECT seq, id, op, 'before_mismatch', deliveries FROM prev
  WHERE op IN ('u', 'd') AND has_prev AND prev_op <> 'd' AND "before" IS DISTINCT FROM prev_after
UNION ALL SELECT seq, id, op, 'insert_over_live', deliveries FROM prev
  WHERE op IN ('r', 'c') AND has_prev AND prev_op <> 'd'
UNION ALL SELECT seq, id, op, 'null_username', deliveries FROM prev
  WHERE "after" IS NOT NULL AND "after".username IS NULL
