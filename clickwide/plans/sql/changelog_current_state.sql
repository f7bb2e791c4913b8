-- Latest change per member id by seq; deleted ids are absent.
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
