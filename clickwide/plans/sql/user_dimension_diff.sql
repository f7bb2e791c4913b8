-- Usernames added, removed or changed between 2024-03-06 and 2024-03-08 (UTC).
WITH old AS (
  WITH state AS (
    WITH keyed AS (
      SELECT CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS mid, seq, op, "after"
      FROM member_changes WHERE ts_ms <= 1709683200000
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
), new AS (
  WITH state AS (
    WITH keyed AS (
      SELECT CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS mid, seq, op, "after"
      FROM member_changes WHERE ts_ms <= 1709856000000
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
)
SELECT coalesce(o.username, n.username) AS username,
       CASE WHEN o.username IS NULL THEN 'added' WHEN n.username IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.id AS old_id, n.id AS new_id
FROM old o FULL OUTER JOIN new n ON o.username = n.username
WHERE o.username IS NULL OR n.username IS NULL
   OR (o.id, o.phone, o.status, o.create_time, o.gender, o.birthday, o.province, o.city, o.job, o.source_type)
      IS DISTINCT FROM (n.id, n.phone, n.status, n.create_time, n.gender, n.birthday, n.province, n.city, n.job, n.source_type)
