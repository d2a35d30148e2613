WITH ev AS (SELECT DISTINCT event_id, bucket, name, content_type, size_bytes, event_time, publish_time FROM upload_events)
SELECT * FROM ev
