-- Event usernames missing from the user dimension, with the member they fold to.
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
), miss AS (
  SELECT username, count(*) AS events, min(eventTime) AS first_event_time, max(eventTime) AS last_event_time
  FROM mall_events WHERE username IS NOT NULL AND username NOT IN (SELECT username FROM users) GROUP BY username
), folded AS (SELECT lower(trim(username, ' ')) AS k, min(username) AS near_member FROM users GROUP BY 1)
SELECT m.username, m.events, m.first_event_time, m.last_event_time, f.near_member
FROM miss m LEFT JOIN folded f ON lower(trim(m.username, ' ')) = f.k
