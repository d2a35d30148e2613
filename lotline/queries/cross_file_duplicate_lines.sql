SELECT value, count(DISTINCT file_name) AS n_files, count(*) AS n_lines, min(file_name) AS first_file
FROM listing_lines
WHERE NOT starts_with(value, 'make')
GROUP BY value
HAVING count(DISTINCT file_name) >= 2
