-- Daily events, sessions and visitors per page type (smallest non-null pt per prefix).
WITH pt AS (SELECT url_prefix, min(f.pt) AS page_type FROM page_catalog GROUP BY url_prefix),
e AS (SELECT *, nullif(regexp_extract(properties['url'], '(?s)^.*/'), '') AS pk FROM mall_events WHERE eventTime IS NOT NULL)
SELECT (DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER)) AS dt, pt.page_type, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT username) AS visitors
FROM e LEFT JOIN pt ON e.pk = pt.url_prefix GROUP BY ALL
