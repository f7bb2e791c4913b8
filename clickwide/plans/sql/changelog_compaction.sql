-- The last change of every member id, tombstones kept.
WITH keyed AS (
  SELECT *, coalesce("after".id, "before".id) AS mid FROM member_changes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY seq DESC) AS rn FROM keyed WHERE mid IS NOT NULL)
SELECT seq, op, ts_ms, "before", "after" FROM ranked WHERE rn = 1
