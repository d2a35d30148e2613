SELECT file_name, count(*) AS n_lines, CAST(sum(octet_length(encode(value)) + 1) AS BIGINT) AS n_bytes
FROM listing_lines
WHERE contains(file_name, 'in/')
GROUP BY file_name
