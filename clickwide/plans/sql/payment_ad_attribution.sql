WITH clicks AS (
    SELECT username, kafka_partition, kafka_offset, eventTime, release_channel
    FROM keyed_events WHERE eventId = 'adClick' AND eventTime IS NOT NULL
), ranked AS (
    SELECT p.kafka_partition, p.kafka_offset, p.username, p.eventTime AS pay_time,
           c.kafka_partition AS click_partition, c.kafka_offset AS click_offset, c.eventTime AS click_time,
           c.release_channel AS click_channel,
           row_number() OVER (PARTITION BY p.kafka_partition, p.kafka_offset
                              ORDER BY c.eventTime DESC NULLS LAST, c.kafka_partition DESC, c.kafka_offset DESC) AS place
    FROM keyed_events p LEFT JOIN clicks c ON c.username = p.username AND c.eventTime <= p.eventTime
    WHERE p.eventId = 'pay' AND p.username IS NOT NULL AND p.eventTime IS NOT NULL
)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
