SELECT CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields,
       count(*) AS n_lines, count(DISTINCT value) AS n_distinct, count(DISTINCT file_name) AS n_files
FROM listing_lines
GROUP BY 1
