-- Session ids shared by two or more usernames.
SELECT session_id, count(DISTINCT username) AS users, count(*) AS events
FROM mall_events WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(DISTINCT username) >= 2
