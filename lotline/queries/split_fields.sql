SELECT line_id, string_split(value, ',') AS fields, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields
FROM listing_lines
