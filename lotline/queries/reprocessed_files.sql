WITH ev AS (SELECT DISTINCT event_id, bucket, name, content_type, size_bytes, event_time, publish_time FROM upload_events)
, per AS (
  SELECT name, count(*) AS n_events, min(event_time) AS first_event_time, max(event_time) AS last_event_time
  FROM ev WHERE contains(name, 'in/') GROUP BY name HAVING count(*) >= 2
), lines AS (SELECT file_name, count(*) AS n_lines FROM listing_lines GROUP BY file_name)
SELECT p.name, p.n_events, p.first_event_time, p.last_event_time, coalesce(l.n_lines, 0) AS n_lines
FROM per p LEFT JOIN lines l ON p.name = l.file_name
