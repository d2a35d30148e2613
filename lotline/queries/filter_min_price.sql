WITH texts AS (
  SELECT DISTINCT value FROM listing_lines WHERE NOT starts_with(value, 'make')
), f AS (
  SELECT value, string_split(value, ',') AS f FROM texts
), p AS (
  SELECT value, len(f) AS n_fields,
    replace(f[1], '-', ' ') AS make, f[2] AS model,
    TRY_CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS price,
    TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS year,
    f[5] AS condition,
    TRY_CAST(regexp_extract(f[6], '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan)))\s*$', 1) AS DOUBLE) AS mileage,
    f[7] AS fuel_type,
    f[8] IN ('', 'nan') AS volume_is_null,
    TRY_CAST(regexp_extract(f[8], '^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan)))\s*$', 1) AS DOUBLE) AS volume_num,
    f[9] AS color, f[10] AS transmission, f[11] AS drive_unit, f[12] AS segment
  FROM f
)
SELECT make, model, price, year, condition, mileage, fuel_type,
       CASE WHEN volume_is_null THEN NULL ELSE volume_num END AS volume,
       color, transmission, drive_unit, segment
FROM p
WHERE n_fields >= 12 AND price IS NOT NULL AND year IS NOT NULL AND mileage IS NOT NULL
  AND (volume_is_null OR volume_num IS NOT NULL)
  AND price >= 7000
