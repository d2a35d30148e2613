WITH ev AS (SELECT DISTINCT event_id, bucket, name, content_type, size_bytes, event_time, publish_time FROM upload_events)
, d AS (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM ev),
per AS (
  SELECT day, count(*) AS n_events, count(*) FILTER (WHERE contains(name, 'in/')) AS n_accepted,
         count(DISTINCT name) AS n_names, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
  FROM d GROUP BY day
), lines AS (SELECT file_name, count(*) AS n_lines FROM listing_lines GROUP BY file_name),
dn AS (SELECT DISTINCT day, name FROM d WHERE contains(name, 'in/')),
nl AS (SELECT dn.day, sum(l.n_lines) AS n_lines FROM dn JOIN lines l ON dn.name = l.file_name GROUP BY dn.day)
SELECT per.day, n_events, n_accepted, n_names, total_bytes, CAST(coalesce(nl.n_lines, 0) AS BIGINT) AS n_lines
FROM per LEFT JOIN nl USING (day)
