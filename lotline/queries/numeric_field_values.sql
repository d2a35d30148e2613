WITH src AS (
  SELECT string_split(value, ',') AS f FROM listing_lines
  WHERE NOT starts_with(value, 'make') AND len(string_split(value, ',')) >= 12
), pairs AS (
  SELECT 'price' AS field_name, f[3] AS raw FROM src
  UNION ALL SELECT 'year', f[4] FROM src
  UNION ALL SELECT 'mileage', f[6] FROM src
  UNION ALL SELECT 'volume', f[8] FROM src
), counted AS (
  SELECT field_name, raw, count(*) AS n_lines FROM pairs GROUP BY ALL
), conv AS (
  SELECT *,
    CAST(TRY_CAST(regexp_extract(raw, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS DOUBLE) AS as_int,
    TRY_CAST(regexp_extract(raw, '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan)))\s*$', 1) AS DOUBLE) AS as_float
  FROM counted
)
SELECT field_name, raw,
  CASE WHEN field_name IN ('price', 'year') THEN as_int IS NOT NULL
       WHEN field_name = 'mileage' THEN as_float IS NOT NULL
       ELSE raw IN ('', 'nan') OR as_float IS NOT NULL END AS ok,
  CASE WHEN field_name IN ('price', 'year') THEN as_int
       WHEN field_name = 'mileage' THEN as_float
       WHEN raw IN ('', 'nan') THEN NULL
       ELSE as_float END AS as_double,
  n_lines
FROM conv
