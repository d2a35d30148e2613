WITH ev AS (SELECT DISTINCT event_id, bucket, name, content_type, size_bytes, event_time, publish_time FROM upload_events)
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS n_events,
       count(*) FILTER (WHERE contains(name, 'in/')) AS n_accepted, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM ev GROUP BY 1
