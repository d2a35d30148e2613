SELECT value, count(*) AS copies, count(DISTINCT file_name) AS n_files, min(line_id) AS first_line_id
FROM listing_lines
WHERE NOT starts_with(value, 'make')
GROUP BY value
