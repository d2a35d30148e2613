SELECT file_name, count(*) AS n_lines, contains(file_name, 'in/') AS accepted
FROM listing_lines
WHERE file_name NOT IN (SELECT name FROM upload_events WHERE name IS NOT NULL)
GROUP BY file_name
