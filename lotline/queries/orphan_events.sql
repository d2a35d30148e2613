WITH ev AS (SELECT DISTINCT event_id, bucket, name, content_type, size_bytes, event_time, publish_time FROM upload_events)
SELECT event_id, bucket, name, event_time
FROM ev
WHERE contains(name, 'in/') AND name NOT IN (SELECT DISTINCT file_name FROM listing_lines)
