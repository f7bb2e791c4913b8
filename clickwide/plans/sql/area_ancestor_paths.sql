-- Ancestor chain of every area, stopping at parentid 0, a missing parent or a repeat.
WITH RECURSIVE walk(id, cur, par, path, depth, done) AS (
  SELECT id, id, parentid, [id], 0, parentid IS NULL OR parentid = 0 FROM areas
  UNION ALL
  SELECT w.id, a.id, a.parentid, list_prepend(a.id, w.path), w.depth + 1, a.parentid IS NULL OR a.parentid = 0
  FROM walk w JOIN areas a ON a.id = w.par
  WHERE NOT w.done AND NOT list_contains(w.path, a.id)
), last AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY depth DESC) AS rn FROM walk)
SELECT id, CAST(depth AS INTEGER) AS depth, cur AS root_id, par IS NOT NULL AND par = 0 AS rooted, path
FROM last WHERE rn = 1
