WITH texts AS (
  SELECT file_name, value, count(*) AS copies, min(line_no) AS first_line_no
  FROM listing_lines WHERE NOT starts_with(value, 'make') GROUP BY file_name, value
), f AS (
  SELECT *, string_split(value, ',') AS f FROM texts
), p AS (
  SELECT file_name, value, copies, first_line_no, len(f) AS n_fields,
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
  SELECT file_name, value, copies, first_line_no, make, model, price, year, condition, mileage, fuel_type,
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
), lookup AS (
  SELECT value, price FROM (
    SELECT value, price, row_number() OVER (PARTITION BY value ORDER BY _id) AS rn
    FROM bonus_prices WHERE type = 'drive_unit' AND value IS NOT NULL) WHERE rn = 1
), valid AS (
  SELECT * FROM parsed WHERE reason IS NULL AND price >= 7000 AND drive_unit <> ''
), enriched_all AS (
  SELECT v.*, l.price AS bonus_price,
    CASE WHEN l.value IS NULL THEN 'no_bonus' WHEN l.price IS NULL THEN 'null_bonus_price' END AS enrich_reason
  FROM valid v LEFT JOIN lookup l ON v.drive_unit = l.value
)
, ev AS (SELECT DISTINCT event_id, name FROM upload_events WHERE contains(name, 'in/'))
SELECT ev.event_id, e.file_name, make, model, price, year, condition, mileage, fuel_type, volume, transmission, drive_unit, 'drive_unit' AS bonus_type, bonus_price
FROM enriched_all e JOIN ev ON e.file_name = ev.name
WHERE e.enrich_reason IS NULL
