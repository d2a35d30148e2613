WITH texts AS (
  SELECT value, min(line_id) AS first_line_id
  FROM listing_lines WHERE NOT starts_with(value, 'make') GROUP BY value
), f AS (
  SELECT *, string_split(value, ',') AS f FROM texts
), p AS (
  SELECT value, first_line_id, len(f) AS n_fields,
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
  SELECT value, first_line_id, make, model, price, year, condition, mileage, fuel_type,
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
), bonuses AS (
  SELECT type, value, price FROM bonus_prices WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY type, value ORDER BY _id) = 1
), cells AS (
  SELECT v.*, t.type, t.cell FROM valid v, LATERAL (VALUES ('make', v.make), ('model', v.model), ('condition', v.condition),
    ('fuel_type', v.fuel_type), ('color', v.color), ('transmission', v.transmission), ('drive_unit', v.drive_unit), ('segment', v.segment)) t(type, cell)
)
SELECT make, model, c.price, year, condition, mileage, fuel_type, volume, transmission, drive_unit, c.type AS bonus_type, b.price AS bonus_price
FROM cells c JOIN bonuses b ON c.type = b.type AND c.cell = b.value WHERE b.price IS NOT NULL
