WITH src AS (
  SELECT line_id, file_name, string_split(value, ',') AS f FROM listing_lines
  WHERE NOT starts_with(value, 'make') AND len(string_split(value, ',')) >= 12
), n AS (
  SELECT line_id, file_name,
    CASE WHEN f[1] = '' OR lower(f[1]) = 'nan' THEN NULL ELSE f[1] END AS make,
    CASE WHEN f[2] = '' OR lower(f[2]) = 'nan' THEN NULL ELSE f[2] END AS model,
    CASE WHEN f[3] = '' OR lower(f[3]) = 'nan' THEN NULL ELSE f[3] END AS price_t,
    CASE WHEN f[4] = '' OR lower(f[4]) = 'nan' THEN NULL ELSE f[4] END AS year_t,
    CASE WHEN f[5] = '' OR lower(f[5]) = 'nan' THEN NULL ELSE f[5] END AS condition,
    CASE WHEN f[6] = '' OR lower(f[6]) = 'nan' THEN NULL ELSE f[6] END AS mileage_t,
    CASE WHEN f[7] = '' OR lower(f[7]) = 'nan' THEN NULL ELSE f[7] END AS fuel_type,
    CASE WHEN f[8] = '' OR lower(f[8]) = 'nan' THEN NULL ELSE f[8] END AS volume_t,
    CASE WHEN f[9] = '' OR lower(f[9]) = 'nan' THEN NULL ELSE f[9] END AS color,
    CASE WHEN f[10] = '' OR lower(f[10]) = 'nan' THEN NULL ELSE f[10] END AS transmission,
    CASE WHEN f[11] = '' OR lower(f[11]) = 'nan' THEN NULL ELSE f[11] END AS drive_unit,
    CASE WHEN f[12] = '' OR lower(f[12]) = 'nan' THEN NULL ELSE f[12] END AS segment
  FROM src
), c AS (
  SELECT *,
    TRY_CAST(regexp_extract(price_t, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS price_usd,
    TRY_CAST(regexp_extract(year_t, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS year,
    TRY_CAST(regexp_extract(mileage_t, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS mileage,
    TRY_CAST(regexp_extract(volume_t, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS volume_cm3
  FROM n
), profile AS (
  SELECT line_id, file_name, make, model, price_usd, year, condition, mileage, fuel_type, volume_cm3,
         color, transmission, drive_unit, segment
  FROM c
  WHERE (price_t IS NULL OR price_usd IS NOT NULL) AND (year_t IS NULL OR year IS NOT NULL)
    AND (mileage_t IS NULL OR mileage IS NOT NULL) AND (volume_t IS NULL OR volume_cm3 IS NOT NULL)
)
SELECT count(*) FILTER (WHERE price_usd > 100000) AS n FROM profile
