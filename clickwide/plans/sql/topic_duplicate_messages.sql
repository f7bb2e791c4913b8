-- Values sent two or more times, with the first copy and the time spread.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn,
                  count(*) OVER (PARTITION BY value) AS copies,
                  (max(epoch_us(kafka_ts)) OVER (PARTITION BY value) - min(epoch_us(kafka_ts)) OVER (PARTITION BY value)) // 1000 AS spread_ms
           FROM event_json WHERE value IS NOT NULL)
SELECT kafka_partition AS first_partition, kafka_offset AS first_offset, copies, spread_ms FROM r WHERE rn = 1 AND copies >= 2
