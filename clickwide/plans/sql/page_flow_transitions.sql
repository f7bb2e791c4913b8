-- Consecutive URL-prefix pairs within sessions, repeated rows dropped first.
WITH d AS (
  SELECT DISTINCT ON (username, session_id, eventId, eventTime, lat, lng, release_channel, device_type,
                      map_entries(properties), ingest_ts) *
  FROM mall_events
), r AS (
  SELECT session_id, eventTime, ingest_ts, nullif(regexp_extract(properties['url'], '(?s)^.*/'), '') AS p FROM d
  WHERE session_id IS NOT NULL AND eventTime IS NOT NULL AND nullif(regexp_extract(properties['url'], '(?s)^.*/'), '') IS NOT NULL
), t AS (
  SELECT p AS from_prefix, lead(p) OVER (PARTITION BY session_id ORDER BY eventTime, ingest_ts, p) AS to_prefix FROM r)
SELECT from_prefix, to_prefix, count(*) AS transitions FROM t WHERE to_prefix IS NOT NULL GROUP BY ALL
