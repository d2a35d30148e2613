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
, cols AS (
SELECT 'make' AS column_name, 0 AS position, count(*) AS n_rows, count(*) FILTER (WHERE make IS NULL) AS n_missing,
  count(DISTINCT make) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max
FROM profile
UNION ALL
SELECT 'model' AS column_name, 1 AS position, count(*) AS n_rows, count(*) FILTER (WHERE model IS NULL) AS n_missing,
  count(DISTINCT model) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max
FROM profile
UNION ALL
SELECT 'price_usd' AS column_name, 2 AS position, count(*) AS n_rows, count(*) FILTER (WHERE price_usd IS NULL) AS n_missing,
  count(DISTINCT price_usd) AS n_distinct, avg(price_usd) AS mean, stddev_samp(price_usd) AS stddev, CAST(min(price_usd) AS DOUBLE) AS min,
  quantile_cont(price_usd, 0.25) AS q1, quantile_cont(price_usd, 0.5) AS median, quantile_cont(price_usd, 0.75) AS q3, CAST(max(price_usd) AS DOUBLE) AS max
FROM profile
UNION ALL
SELECT 'year' AS column_name, 3 AS position, count(*) AS n_rows, count(*) FILTER (WHERE year IS NULL) AS n_missing,
  count(DISTINCT year) AS n_distinct, avg(year) AS mean, stddev_samp(year) AS stddev, CAST(min(year) AS DOUBLE) AS min,
  quantile_cont(year, 0.25) AS q1, quantile_cont(year, 0.5) AS median, quantile_cont(year, 0.75) AS q3, CAST(max(year) AS DOUBLE) AS max
FROM profile
UNION ALL
SELECT 'condition' AS column_name, 4 AS position, count(*) AS n_rows, count(*) FILTER (WHERE condition IS NULL) AS n_missing,
  count(DISTINCT condition) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max
FROM profile
UNION ALL
SELECT 'mileage' AS column_name, 5 AS position, count(*) AS n_rows, count(*) FILTER (WHERE mileage IS NULL) AS n_missing,
  count(DISTINCT mileage) AS n_distinct, avg(mileage) AS mean, stddev_samp(mileage) AS stddev, CAST(min(mileage) AS DOUBLE) AS min,
  quantile_cont(mileage, 0.25) AS q1, quantile_cont(mileage, 0.5) AS median, quantile_cont(mileage, 0.75) AS q3, CAST(max(mileage) AS DOUBLE) AS max
FROM profile
UNION ALL
SELECT 'fuel_type' AS column_name, 6 AS position, count(*) AS n_rows, count(*) FILTER (WHERE fuel_type IS NULL) AS n_missing,
  count(DISTINCT fuel_type) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max
FROM profile
UNION ALL
SELECT 'volume_cm3' AS column_name, 7 AS position, count(*) AS n_rows, count(*) FILTER (WHERE volume_cm3 IS NULL) AS n_missing,
  count(DISTINCT volume_cm3) AS n_distinct, avg(volume_cm3) AS mean, stddev_samp(volume_cm3) AS stddev, CAST(min(volume_cm3) AS DOUBLE) AS min,
  quantile_cont(volume_cm3, 0.25) AS q1, quantile_cont(volume_cm3, 0.5) AS median, quantile_cont(volume_cm3, 0.75) AS q3, CAST(max(volume_cm3) AS DOUBLE) AS max
FROM profile
UNION ALL
SELECT 'color' AS column_name, 8 AS position, count(*) AS n_rows, count(*) FILTER (WHERE color IS NULL) AS n_missing,
  count(DISTINCT color) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max
FROM profile
UNION ALL
SELECT 'transmission' AS column_name, 9 AS position, count(*) AS n_rows, count(*) FILTER (WHERE transmission IS NULL) AS n_missing,
  count(DISTINCT transmission) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max
FROM profile
UNION ALL
SELECT 'drive_unit' AS column_name, 10 AS position, count(*) AS n_rows, count(*) FILTER (WHERE drive_unit IS NULL) AS n_missing,
  count(DISTINCT drive_unit) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max
FROM profile
UNION ALL
SELECT 'segment' AS column_name, 11 AS position, count(*) AS n_rows, count(*) FILTER (WHERE segment IS NULL) AS n_missing,
  count(DISTINCT segment) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max
FROM profile
), dup AS (
  SELECT coalesce(sum(c), 0) AS n_duplicate_rows FROM (
    SELECT count(*) AS c FROM profile GROUP BY make, model, price_usd, year, condition, mileage, fuel_type, volume_cm3, color, transmission, drive_unit, segment HAVING count(*) >= 2)
)
SELECT column_name, CAST(position AS INTEGER) AS position, n_rows, n_missing, n_distinct, mean, stddev, min, q1, median, q3, max,
       CAST((SELECT n_duplicate_rows FROM dup) AS BIGINT) AS n_duplicate_rows
FROM cols
