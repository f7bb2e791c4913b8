-- Per day: events without username, from non-members and from members.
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
), e AS (
  SELECT m.*, u.username AS member FROM mall_events m LEFT JOIN users u ON m.username = u.username
  WHERE m.eventTime IS NOT NULL)
SELECT (DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER)) AS dt, count(*) AS events, count(*) FILTER (WHERE username IS NULL) AS no_username,
       count(*) FILTER (WHERE username IS NOT NULL AND member IS NULL) AS non_member,
       count(DISTINCT username) FILTER (WHERE username IS NOT NULL AND member IS NULL) AS non_member_names,
       count(*) FILTER (WHERE member IS NOT NULL) AS member_events
FROM e GROUP BY 1
