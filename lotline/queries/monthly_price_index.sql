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
), dated AS (
  SELECT value, any_value(make) AS make, any_value(model) AS model, any_value(year) AS year, any_value(price) AS price,
    date_trunc('month', min(event_time) AT TIME ZONE 'UTC')::DATE AS month
  FROM rows_ok JOIN upload_events ON name = file_name WHERE price >= 7000 GROUP BY value
), segments AS (
  SELECT month, make, model, year, count(*) AS n, sum(price)::DOUBLE AS total FROM dated GROUP BY ALL
), months AS (
  SELECT month, count(*) AS n_listings, lag(month) OVER (ORDER BY month) AS previous FROM dated GROUP BY month
), changes AS (
  SELECT m.month, any_value(n_listings) AS n_listings, count(p.month) AS n_segments,
    sum(p.n * s.total / s.n) FILTER (p.month IS NOT NULL) / sum(p.total) AS price_change
  FROM months m JOIN segments s ON s.month = m.month
  LEFT JOIN segments p ON p.month = m.previous AND p.make = s.make AND p.model = s.model AND p.year = s.year
  GROUP BY m.month
)
SELECT month, n_listings, n_segments, price_change,
  100 * exp(sum(ln(coalesce(price_change, 1))) OVER (ORDER BY month)) AS price_index
FROM changes
