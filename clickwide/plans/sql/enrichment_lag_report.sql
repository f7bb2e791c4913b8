SELECT b.batch_id, b.run, b.committed_ts, count(l.batch_id) AS messages,
       min(epoch_ms(b.committed_ts) - epoch_ms(e.kafka_ts)) AS min_delay_ms,
       avg(epoch_ms(b.committed_ts) - epoch_ms(e.kafka_ts)) AS avg_delay_ms,
       max(epoch_ms(b.committed_ts) - epoch_ms(e.kafka_ts)) AS max_delay_ms,
       count(*) FILTER (WHERE l.found AND l.retries >= 1) AS settled_by_retry
FROM enrichment_batches b
LEFT JOIN enrichment_lookups l ON l.batch_id = b.batch_id AND l.run = b.run
LEFT JOIN event_json e ON e.kafka_partition = l.kafka_partition AND e.kafka_offset = l.kafka_offset
WHERE b.committed_ts IS NOT NULL
GROUP BY b.batch_id, b.run, b.committed_ts
