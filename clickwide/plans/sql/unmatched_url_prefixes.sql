-- Event URL prefixes missing from the page catalog.
WITH p AS (SELECT nullif(regexp_extract(properties['url'], '(?s)^.*/'), '') AS url_prefix, username, eventTime FROM mall_events)
SELECT url_prefix, count(*) AS events, count(DISTINCT username) AS users, min(eventTime) AS first_event_time
FROM p WHERE url_prefix IS NOT NULL AND url_prefix NOT IN (SELECT url_prefix FROM page_catalog)
GROUP BY url_prefix
