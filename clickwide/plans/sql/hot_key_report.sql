-- Usernames (NULL as one group) with at least 1% of all events.
SELECT username, count(*) AS events, count(*) / (SELECT count(*) FROM mall_events)::DOUBLE AS share
FROM mall_events GROUP BY username
HAVING count(*) >= 0.01 * (SELECT count(*) FROM mall_events)
