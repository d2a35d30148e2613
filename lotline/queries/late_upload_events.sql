WITH ev AS (SELECT DISTINCT event_id, bucket, name, content_type, size_bytes, event_time, publish_time FROM upload_events)
SELECT event_id, name, event_time, publish_time,
       (epoch_us(publish_time) - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM ev
WHERE (epoch_us(publish_time) - epoch_us(event_time)) / 1000000.0 > 3600
