WITH filled AS (
  SELECT file_name, line_no, string_split(value, ',') AS f FROM listing_lines WHERE regexp_matches(value, '[^ \t\n\x0B\f\r]')
), header AS (
  SELECT file_name, min(line_no) AS header_no, arg_min(f, line_no) AS names FROM filled GROUP BY file_name
), columns AS (
  SELECT file_name, header_no, unnest(names) AS column_name, generate_subscripts(names, 1) AS i FROM header
), cells AS (
  SELECT c.file_name, c.i, c.column_name, d.line_no, CASE WHEN lower(d.f[c.i]) NOT IN ('', 'nan') THEN d.f[c.i] END AS t
  FROM columns c LEFT JOIN filled d ON d.file_name = c.file_name AND d.line_no > c.header_no
)
SELECT file_name, (i - 1)::INTEGER AS position, column_name,
  CASE WHEN count(t) = 0 THEN NULL
    WHEN bool_and(TRY_CAST(regexp_extract(t, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL) FILTER (t IS NOT NULL) THEN 'bigint'
    WHEN bool_and(regexp_matches(t, '^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$')) FILTER (t IS NOT NULL) THEN 'double'
    ELSE 'string' END AS inferred_type,
  count(line_no) AS n_rows, count(line_no) - count(t) AS n_missing
FROM cells GROUP BY file_name, i, column_name
