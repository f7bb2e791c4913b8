-- Member changes per UTC day and operation.
SELECT (DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER)) AS dt, op, count(*) AS rows, count(DISTINCT seq) AS changes,
       count(DISTINCT coalesce("after".id, "before".id)) AS members, count(*) - count(DISTINCT seq) AS redeliveries
FROM member_changes GROUP BY ALL
