SELECT line_id, file_name, line_no, value
FROM listing_lines
WHERE NOT starts_with(value, 'make')
