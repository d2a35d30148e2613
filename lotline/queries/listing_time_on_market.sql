WITH texts AS (
  SELECT DISTINCT file_name, value, NULL AS first_line_id
  FROM listing_lines WHERE NOT starts_with(value, 'make')
), f AS (
  SELECT *, string_split(value, ',') AS f FROM texts
), p AS (
  SELECT file_name, value, first_line_id, len(f) AS n_fields,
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
), parsed AS (
  SELECT file_name, value, first_line_id, make, model, price, year, condition, mileage, fuel_type,
    CASE WHEN volume_is_null THEN NULL ELSE volume_num END AS volume,
    color, transmission, drive_unit, segment,
    CASE
      WHEN n_fields < 12 THEN 'too_few_fields'
      WHEN price IS NULL THEN 'bad_price'
      WHEN year IS NULL THEN 'bad_year'
      WHEN mileage IS NULL THEN 'bad_mileage'
      WHEN NOT volume_is_null AND volume_num IS NULL THEN 'bad_volume'
    END AS reason
  FROM p
), rows_ok AS (
  SELECT * FROM parsed WHERE reason IS NULL
)
SELECT make, model, price, year, condition, mileage, fuel_type, volume, color, transmission, drive_unit, segment,
  count(DISTINCT file_name) AS n_files, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM rows_ok LEFT JOIN upload_events ON name = file_name
GROUP BY make, model, price, year, condition, mileage, fuel_type, volume, color, transmission, drive_unit, segment
