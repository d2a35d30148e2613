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
), bonus_docs AS (
  SELECT _id, value, price FROM bonus_prices WHERE type = 'drive_unit' AND value IS NOT NULL
), lookup AS (
  SELECT value, _id, price, n_docs FROM (
    SELECT value, _id, price, count(*) OVER (PARTITION BY value) AS n_docs,
           row_number() OVER (PARTITION BY value ORDER BY _id) AS rn
    FROM bonus_docs) WHERE rn = 1
), enriched_all AS (
  SELECT v.*, l.value IS NOT NULL AS matched, l.price AS bonus_price,
    CASE WHEN l.value IS NULL THEN 'no_bonus' WHEN l.price IS NULL THEN 'null_bonus_price' END AS enrich_reason
  FROM valid v LEFT JOIN lookup l ON v.drive_unit = l.value
), enriched AS (
  SELECT make, model, price, year, condition, mileage, fuel_type, volume, transmission, drive_unit,
         'drive_unit' AS bonus_type, bonus_price
  FROM enriched_all WHERE enrich_reason IS NULL
)
SELECT drive_unit, count(*) AS n, max(bonus_price) AS bonus_price, CAST(sum(price) AS BIGINT) AS sum_price,
       CAST(sum(bonus_price) AS BIGINT) AS sum_bonus, sum(bonus_price) / sum(price) AS bonus_share
FROM enriched GROUP BY drive_unit
