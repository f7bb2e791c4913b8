-- Per properties key: rows holding it, NULL values, longest value, values over 40 bytes.
WITH kv AS (SELECT unnest(map_keys(properties)) AS key, unnest(map_values(properties)) AS value FROM mall_events)
SELECT key, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(max(length(value)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE octet_length(encode(value)) > 40) AS over_40_bytes
FROM kv GROUP BY key
