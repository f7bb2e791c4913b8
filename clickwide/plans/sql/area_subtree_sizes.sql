-- Descendants at any depth of every area, from the ancestor chains.
WITH RECURSIVE walk(id, cur, par, path, depth, done) AS (
  SELECT id, id, parentid, [id], 0, parentid IS NULL OR parentid = 0 FROM areas
  UNION ALL
  SELECT w.id, a.id, a.parentid, list_prepend(a.id, w.path), w.depth + 1, a.parentid IS NULL OR a.parentid = 0
  FROM walk w JOIN areas a ON a.id = w.par
  WHERE NOT w.done AND NOT list_contains(w.path, a.id)
), last AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY depth DESC) AS rn FROM walk
), contrib AS (
  SELECT unnest(path[1:len(path) - 1]) AS ancestor, a.level, a.bd09_lat, a.bd09_lng
  FROM last l JOIN areas a ON a.id = l.id WHERE l.rn = 1
), agg AS (
  SELECT ancestor, count(*) AS descendants, count(*) FILTER (WHERE level = 4) AS leaves,
         count(*) FILTER (WHERE level = 4 AND bd09_lat IS NOT NULL AND bd09_lng IS NOT NULL) AS located_leaves
  FROM contrib GROUP BY ancestor)
SELECT a.id, a.level, coalesce(g.descendants, 0) AS descendants, coalesce(g.leaves, 0) AS leaves,
       coalesce(g.located_leaves, 0) AS located_leaves
FROM areas a LEFT JOIN agg g ON g.ancestor = a.id
