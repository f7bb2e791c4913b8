-- Active members by days since registration per ISO registration week.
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
), m AS (
  SELECT username, id, CAST(create_time AS DATE) AS reg, date_trunc('week', CAST(create_time AS DATE)) AS cohort_week
  FROM users WHERE create_time IS NOT NULL
), sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM m GROUP BY 1),
act AS (
  SELECT m.cohort_week, CAST((DATE '1970-01-01' + CAST(floor(e.eventTime / 86400000) AS INTEGER)) - m.reg AS INTEGER) AS days, count(DISTINCT m.id) AS active_members
  FROM mall_events e JOIN m ON e.username = m.username
  WHERE e.eventTime IS NOT NULL AND (DATE '1970-01-01' + CAST(floor(e.eventTime / 86400000) AS INTEGER)) - m.reg >= 0 GROUP BY 1, 2)
SELECT CAST(act.cohort_week AS DATE) AS cohort_week, act.days, act.active_members, sizes.cohort_size
FROM act JOIN sizes USING (cohort_week)
