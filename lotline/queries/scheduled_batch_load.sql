WITH due AS (
  SELECT DISTINCT name, (publish_time AT TIME ZONE 'UTC')::DATE AS run_date FROM upload_events WHERE contains(name, 'in/')
), read_lines AS (
  SELECT run_date, value FROM due JOIN listing_lines ON name = file_name
), texts AS (
  SELECT DISTINCT run_date, value, NULL AS first_line_id
  FROM read_lines WHERE NOT starts_with(value, 'make')
), f AS (
  SELECT *, string_split(value, ',') AS f FROM texts
), p AS (
  SELECT run_date, value, first_line_id, len(f) AS n_fields,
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
  SELECT run_date, value, first_line_id, make, model, price, year, condition, mileage, fuel_type,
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
), valid AS (
  SELECT * FROM rows_ok WHERE price >= 7000 AND drive_unit <> ''
), invalid AS (
  SELECT * FROM rows_ok WHERE price >= 7000 AND drive_unit = ''
), usable AS (
  SELECT value AS drive_unit FROM (
    SELECT value, price FROM bonus_prices WHERE type = 'drive_unit' AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY _id) = 1
  ) WHERE price IS NOT NULL
), stored AS (
  SELECT run_date, 'valid_cars' AS target FROM valid
  UNION ALL SELECT run_date, 'invalid_cars' FROM invalid
  UNION ALL SELECT run_date, 'car_pricing' FROM valid SEMI JOIN usable USING (drive_unit)
), added AS (
  SELECT r.run_date, t.target, (SELECT count(*) FROM stored s WHERE s.run_date = r.run_date AND s.target = t.target) AS n_added
  FROM (SELECT DISTINCT run_date FROM read_lines) r, (VALUES ('valid_cars'), ('invalid_cars'), ('car_pricing')) t(target)
)
SELECT run_date, target, n_added, sum(n_added) OVER (PARTITION BY target ORDER BY run_date)::BIGINT AS n_total FROM added
