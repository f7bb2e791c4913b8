-- Catalog prefixes that are duplicated, conflicting, unmatchable or incomplete.
WITH per AS (
  SELECT url_prefix, count(*) AS rows,
         count(DISTINCT (f IS NULL, coalesce(f.pt, '<null>'), coalesce(f.sv, '<null>'))) AS variants,
         bool_or(f IS NULL OR f.pt IS NULL OR f.sv IS NULL) AS missing
  FROM page_catalog GROUP BY url_prefix)
SELECT url_prefix, 'duplicate_key' AS problem, rows FROM per WHERE rows > 1
UNION ALL SELECT url_prefix, 'conflicting_values', rows FROM per WHERE variants > 1
UNION ALL SELECT url_prefix, 'no_trailing_slash', rows FROM per WHERE NOT ends_with(url_prefix, '/')
UNION ALL SELECT url_prefix, 'missing_attributes', rows FROM per WHERE missing
